-- uses: styled_requests
SELECT * EXCLUDE (style) FROM styled_requests WHERE style = 'classic'
