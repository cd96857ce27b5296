-- uses: scan_csv_header
SELECT * FROM scan_csv_header
UNION ALL
VALUES ('i8', 'BMW'), ('A4', 'Audi'), ('911', 'Porsche'), ('Corolla', 'Toyota')
