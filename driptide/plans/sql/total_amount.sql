SELECT *, blood_products + bolus + colloids + crystalloids + drips + enteral_nutrition
           + oral_gastric_intake + parenteral_nutrition + supplements AS total_amount
FROM $integrate_rates
