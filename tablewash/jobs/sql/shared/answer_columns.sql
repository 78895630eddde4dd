-- The survey's answers in table order, with their roles and valid ranges.
SELECT position::BIGINT AS position, column_name, role, low::DOUBLE AS low, high::DOUBLE AS high
FROM (VALUES
    (0, 'age', 'measure', 5, 120),
    (1, 'height', 'measure', 1.3, 2.2),
    (2, 'weight', 'measure', 30, 200),
    (3, 'fcvc', 'measure', 1, 3),
    (4, 'ncp', 'measure', 1, 3),
    (5, 'ch2o', 'measure', 1, 3),
    (6, 'faf', 'measure', 0, 5),
    (7, 'tue', 'measure', 0, 3),
    (8, 'family_history_with_overweight', 'flag', NULL, NULL),
    (9, 'favc', 'flag', NULL, NULL),
    (10, 'smoke', 'flag', NULL, NULL),
    (11, 'scc', 'flag', NULL, NULL),
    (12, 'gender', 'category', NULL, NULL),
    (13, 'caec', 'category', NULL, NULL),
    (14, 'calc', 'category', NULL, NULL),
    (15, 'mtrans', 'category', NULL, NULL),
    (16, 'nobeyesdad', 'category', NULL, NULL)
) AS declared(position, column_name, role, low, high)
