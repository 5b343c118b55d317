-- uses: field_cuts
SELECT file_id, line_no, field_no, name, pos_ini, pos_fin,
       -- The texts that stand for a missing value.
       CASE WHEN core NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                              '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None',
                              'n/a', 'nan', 'null')
            THEN stripped END AS value
FROM field_cuts
WHERE sheet = 'Body'
