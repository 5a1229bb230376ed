SELECT unnest([
    '', 'n/a', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '#NA', '<NA>', '-nan', '-NaN',
    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', '#N/A N/A'
]) AS marker
