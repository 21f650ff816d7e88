-- uses: winning_fetches
SELECT * FROM winning_fetches
