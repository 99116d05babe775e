WITH resolved AS (
    SELECT
        note.file_id AS annotation_id,
        coalesce(note.content, '') AS content,
        image.file_id AS image_id,
        image.path
    FROM (
        SELECT
            *,
            'scenes/pos/' || path[20:-5] AS stem,
            [
                regexp_extract(content, 'Image filename\s*:\s*"([^"]*)"', 1), stem || '.png', stem || '.jpg'
            ] AS guesses,
            unnest(guesses) AS guess
        FROM scene_files
        WHERE regexp_full_match(path, 'scenes/annotations/[^/]+\.txt')
    ) note
    JOIN scene_files image ON image.path = note.guess
    QUALIFY row_number() OVER (PARTITION BY note.file_id ORDER BY list_position(guesses, guess)) = 1
)
SELECT image_id, path, arg_min(content, annotation_id) AS content
FROM resolved
GROUP BY ALL
