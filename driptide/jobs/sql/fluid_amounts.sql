SELECT * FROM $total_amount
