-- The French name, the quarter and the season of each month of the year.
SELECT * FROM (VALUES
    (1, 'janvier', 'T1', 'Hiver'),
    (2, 'février', 'T1', 'Hiver'),
    (3, 'mars', 'T1', 'Printemps'),
    (4, 'avril', 'T2', 'Printemps'),
    (5, 'mai', 'T2', 'Printemps'),
    (6, 'juin', 'T2', 'Été'),
    (7, 'juillet', 'T3', 'Été'),
    (8, 'août', 'T3', 'Été'),
    (9, 'septembre', 'T3', 'Automne'),
    (10, 'octobre', 'T4', 'Automne'),
    (11, 'novembre', 'T4', 'Automne'),
    (12, 'décembre', 'T4', 'Hiver')
) AS labels(month_number, month_name_fr, quarter, season)
