-- Whether a number passes a request's comparison with its threshold.
CASE comparison
    WHEN '>' THEN $1 > threshold WHEN '>=' THEN $1 >= threshold
    WHEN '<' THEN $1 < threshold WHEN '<=' THEN $1 <= threshold
END
