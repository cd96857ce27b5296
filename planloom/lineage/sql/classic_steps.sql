-- uses: styled_steps
SELECT * FROM styled_steps WHERE style = 'classic'
