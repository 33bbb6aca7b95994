SELECT * FROM typed_translation
