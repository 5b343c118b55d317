-- The genres that a run searches when it names none.
SELECT ['pop', 'rock', 'latin', 'reggaeton', 'salsa', 'cumbia', 'vallenato', 'hip-hop', 'r-n-b',
        'electronic', 'jazz', 'classical', 'country', 'metal', 'indie', 'folk', 'blues', 'soul',
        'trap', 'bachata'] AS genres
