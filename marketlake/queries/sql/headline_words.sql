SELECT ticker, word
FROM (
    SELECT ticker, unnest(regexp_split_to_array(lower(headline), '[^a-z'']')) AS word
    FROM served_headlines)
WHERE length(word) >= 3 AND NOT list_contains(regexp_split_to_array('
    about after all amid and are before but can could doesn''t don''t for from get gets got had has
    have how into it''s its more most new not now off one only other out over per said say says
    should some such than that the their them then there these they this those top two via was
    were what when where which who whom why will with would you your', '\s+'), word)
