SELECT * EXCLUDE (text) FROM upload_texts
