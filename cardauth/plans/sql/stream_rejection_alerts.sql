-- The verdicts that carry at least one code.
SELECT * FROM verdicts WHERE len(violations) > 0
