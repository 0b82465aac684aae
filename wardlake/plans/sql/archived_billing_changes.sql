SELECT * FROM billing_changes
