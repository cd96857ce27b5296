SELECT * FROM car_offers AS renamed (id, make, model, age, asking_price)
