SELECT DISTINCT * FROM billing
