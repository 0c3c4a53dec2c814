-- uses: person_ids
-- One row per person, every column with the value of the greatest id that has one.
SELECT person_id, count(*) AS id_count,
       arg_max(first_name, customer_id) FILTER (first_name IS NOT NULL) AS first_name,
       arg_max(last_name, customer_id) FILTER (last_name IS NOT NULL) AS last_name,
       arg_max(age, customer_id) FILTER (age IS NOT NULL) AS age,
       any_value(email_key) AS email,
       arg_max(country, customer_id) FILTER (country IS NOT NULL) AS country,
       arg_max(postal_code, customer_id) FILTER (postal_code IS NOT NULL) AS postal_code,
       arg_max(pet_type, customer_id) FILTER (pet_type IS NOT NULL) AS pet_type,
       arg_max(pet_name, customer_id) FILTER (pet_name IS NOT NULL) AS pet_name,
       arg_max(pet_breed, customer_id) FILTER (pet_breed IS NOT NULL) AS pet_breed
FROM star_customer JOIN person_ids USING (customer_id)
GROUP BY person_id
