SELECT dataset AS name, bronze_record_count AS "Bronze", silver_record_count AS "Silver" FROM latest_datasets
