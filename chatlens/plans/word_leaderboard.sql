-- Largest written count per channel and word.
select channel, word, max("count") as "count" from serving_wordfreq
group by channel, word order by "count" desc, channel, word
