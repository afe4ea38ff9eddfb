-- The word-frequency serving table as a set.
select distinct channel, word, "count" from serving_wordfreq
