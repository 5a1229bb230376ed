SELECT cleaned_rows.*, provider, published_at, received_at
FROM cleaned_rows JOIN bulletin_rows USING (row_id)
WHERE source_table = 'bulletin_rows'
