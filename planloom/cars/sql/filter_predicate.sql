SELECT * FROM car_offers WHERE manufacturer <> 'Quorvane' AND age_years > 18 AND price > 3000
