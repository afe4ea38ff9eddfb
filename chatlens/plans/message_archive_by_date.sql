-- Every record of the week's topic, decoded and cleaned, with its event day.
with {decoded_week}, clean as (
  select "timestamp", channel, author, trim(regexp_replace(content, '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ') as content from decoded_wire
)
select cast("timestamp" as date) as event_date, *, len(string_split(content, ' '))::int as word_count from clean
