-- uses: plan_relation_columns
SELECT domain, pos, ordinal, column_name FROM plan_relation_columns WHERE kind = 'LocalRelation'
