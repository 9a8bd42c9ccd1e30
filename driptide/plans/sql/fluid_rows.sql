SELECT *
FROM inputevents
WHERE amountuom = 'ml' AND ordercategoryname <> '16-Pre Admission/Non-ICU'
