-- uses: plan_relation_columns
SELECT domain, pos, ordinal, source, column_name FROM plan_relation_columns WHERE kind = 'LogicalRelation'
