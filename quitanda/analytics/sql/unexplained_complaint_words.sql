-- uses: classify_complaints
SELECT word, count(*) AS complaints, (row_number() OVER (ORDER BY count(*) DESC, word))::INTEGER AS place
FROM (
    SELECT unnest(list_distinct(regexp_split_to_array(lower(review_comment_message), '[^\pL\pM]+'))) AS word
    FROM classify_complaints
    WHERE motivo = 'Outros / Sem detalhe suficiente'
)
WHERE length(word) >= 4
GROUP BY word
QUALIFY place <= 100
