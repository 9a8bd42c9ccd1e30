-- Order category labels, exactly as charted, and the output column that each one feeds.
SELECT *
FROM (VALUES ('01-Drips', 'drips'),
             ('02-Fluids (Crystalloids)', 'crystalloids'),
             ('03-IV Fluid Bolus', 'bolus'),
             ('04-Fluids (Colloids)', 'colloids'),
             ('07-Blood Products', 'blood_products'),
             ('12-Parenteral Nutrition', 'parenteral_nutrition'),
             ('14-Oral/Gastric Intake', 'oral_gastric_intake'),
             ('15-Supplements', 'supplements')) AS labels(label, listed_as)
