SELECT DISTINCT city FROM typed_rows
