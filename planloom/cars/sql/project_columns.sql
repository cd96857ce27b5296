SELECT model, manufacturer FROM car_offers
