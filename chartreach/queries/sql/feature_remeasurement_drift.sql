WITH newest AS (
    WITH features AS (FROM feature_updates)
    SELECT id, audio FROM {{feature_rows}}
    WHERE has_audio
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1
),
changes AS (
    SELECT unnest(['danceability', 'energy', 'tempo', 'valence', 'acousticness',
                   'loudness', 'speechiness', 'instrumentalness', 'liveness']) AS feature,
           unnest(newest.audio) - unnest(own.audio) AS change
    FROM newest JOIN {{catalogue_tracks}} AS own ON track_id = id
)
SELECT feature, count() AS track_count, count() FILTER (change <> 0) AS changed_tracks,
       avg(change) AS mean_change, avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM changes
GROUP BY feature
