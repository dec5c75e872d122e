SELECT calls.*, brand
FROM calls LEFT JOIN brand_model ON lower(calls.model) = lower(brand_model.model)
