SELECT *
FROM $boluses AS given
WHERE NOT EXISTS (
    SELECT 1
    FROM chartevents JOIN d_items USING (itemid)
    WHERE item_group = 'Mean pressure' AND valuenum IS NOT NULL
      AND chartevents.stay_id = given.stay_id
      AND charttime > starttime AND charttime <= starttime + INTERVAL 60 MINUTE
)
