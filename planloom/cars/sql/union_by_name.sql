-- uses: scan_csv_header
SELECT * FROM scan_csv_header UNION ALL BY NAME SELECT manufacturer, model FROM car_offers
