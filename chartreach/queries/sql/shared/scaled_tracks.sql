-- Each catalogue track's style values, divided by their deviations over the joined table's tracks.
WITH members AS {{joined_tracks}},
deviations AS (
    SELECT axis, if(min(audio[axis]) < max(audio[axis]), stddev_samp(audio[axis]), NULL) AS deviation
    FROM members, range(1, 6) AS axes(axis)
    GROUP BY axis
)
SELECT track_id,
       track_id IN (SELECT track_id FROM members) AS in_cohort,
       list(audio[axis] ORDER BY axis) AS raw_values,
       list(coalesce(audio[axis] / deviation, 0) ORDER BY axis) AS scaled_values
FROM {{catalogue_tracks}}, deviations
GROUP BY track_id
