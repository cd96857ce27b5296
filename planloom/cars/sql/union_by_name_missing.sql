-- uses: dealer_cars
SELECT * FROM dealer_cars UNION ALL BY NAME SELECT * FROM car_offers
