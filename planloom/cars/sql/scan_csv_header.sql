-- uses: dealer_cars
SELECT model, manufacturer FROM dealer_cars
