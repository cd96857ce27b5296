-- uses: scan_plans
SELECT * FROM scan_plans
