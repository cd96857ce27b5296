-- uses: classic_steps
SELECT domain, pos, parent_pos, kind, label, kept_children FROM classic_steps
