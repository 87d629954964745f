-- Every transaction that was not returned.
FROM described_transactions WHERE NOT is_returned
