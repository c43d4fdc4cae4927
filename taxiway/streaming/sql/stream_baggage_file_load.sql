-- uses: bags
SELECT * FROM bags
