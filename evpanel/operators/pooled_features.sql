-- uses: complete_features
SELECT * EXCLUDE (n_complete)
FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n_complete FROM complete_features)
WHERE n_complete >= 30
