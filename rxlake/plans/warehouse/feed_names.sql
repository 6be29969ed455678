-- The three feeds, for reports that list each of them even when it has no rows.
SELECT unnest(['EPD', 'PCA', 'SCMD']) AS feed
