SELECT DISTINCT lower(rtrim(label, ' ')) AS label, spelling AS concept_class
FROM lookups JOIN (VALUES ('Energía'), ('Potencia')) known(spelling)
    ON lower(rtrim(concept_class, ' ')) = lower(spelling)
WHERE kind = 'concept'
