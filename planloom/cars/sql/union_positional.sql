-- uses: scan_csv_header
SELECT * FROM scan_csv_header UNION ALL SELECT model, manufacturer FROM car_offers
