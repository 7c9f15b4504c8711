-- The context score of each text with a lexicon word.
-- uses: post_texts, text_words
WITH marked AS (
    SELECT text_id, nth, token, effect,
           regexp_matches(token, '\p{Lu}') AND NOT regexp_matches(token, '\p{Ll}') AS capitals,
           CASE effect WHEN 'boost' THEN 1 WHEN 'dampen' THEN -1 ELSE 0 END AS push
    FROM text_words LEFT JOIN word_modifiers ON lower(token) = word
), placed AS (
    SELECT *,
           capitals AND NOT bool_and(capitals) OVER (PARTITION BY text_id) AS stressed,
           min(nth) FILTER (lower(token) = 'but') OVER (PARTITION BY text_id) AS but_nth,
           lag(push, 1, 0) OVER w + 0.95 * lag(push, 2, 0) OVER w + 0.9 * lag(push, 3, 0) OVER w AS pushed,
           count(*) FILTER (effect = 'negate') OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negations
    FROM marked
    WINDOW w AS (PARTITION BY text_id ORDER BY nth)
), sums AS (
    SELECT text_id,
           sum((valence + sign(valence) * (0.733 * stressed::INT + 0.293 * pushed))::DECIMAL(20, 5)
               * [1, -0.74, 0.5476, -0.405224][negations + 1]::DECIMAL(7, 6)
               * CASE WHEN nth < but_nth THEN 0.5 WHEN nth > but_nth THEN 1.5 ELSE 1.0 END) AS total
    FROM placed JOIN lexicon ON lower(token) = word
    GROUP BY text_id
)
SELECT text_id, round(s / sqrt(s * s + 15), 4) AS mood
FROM (SELECT text_id, (total + sign(total) * 0.292 * least(len(string_split(text, '!')) - 1, 4))::DOUBLE AS s
      FROM sums JOIN post_texts ON text_id = md5(text))
