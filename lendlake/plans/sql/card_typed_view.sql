SELECT * FROM typed_staging
