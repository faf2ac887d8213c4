"""DuckDB SQL for variant call parsing, type inference, search and scoring."""

from __future__ import annotations

from tablewright.queries.shared_sql import (
    SMALL_INTEGER,
    any_mismatch,
    is_blank,
    infer_type_rank,
    type_name_for_rank,
    parse_double,
    strip,
)
from tablewright.queries.variants import COHORT_FILE

# Predictor code weights, defined independently of the scoring code so that tests can compare them.
_CODE_WEIGHTS = {
    "FATHMM MetaLR MetaSVM SIFT": {"D": 1, "T": 0},
    "LRT": {"D": 1, "N": 0, "U": 0},
    "MutationAssessor": {"H": 1, "M": 0.5, "L": 0.25, "N": 0},
    "MutationTaster": {"D": 1, "A": 1, "P": 0, "N": 0},
    "PROVEAN fathmm_MKL_coding": {"D": 1, "N": 0},
    "Polyphen2_HDIV Polyphen2_HVAR": {"D": 1, "P": 0.5, "B": 0},
}
PREDICTOR_KEYS = sorted(
    f"{name}_pred" for names in _CODE_WEIGHTS for name in names.split()
)

_WEIGHT_ROWS = ", ".join(
    f"('{name}_pred', '{code}', {weight}::DOUBLE)"
    for names, codes in _CODE_WEIGHTS.items()
    for name in names.split()
    for code, weight in codes.items()
)
_PIVOTED_CODES = ", ".join(
    f"max(info_value) FILTER (info_key = '{key}') AS {key}" for key in PREDICTOR_KEYS
)

PARSED_LINES_CTES = f"""
split AS (SELECT *, string_split(line_text, chr(9)) AS f FROM vcf_lines),
headers AS (
    SELECT file_name, line_id, f[10:] AS names FROM split WHERE starts_with(line_text, '#CHROM')
),
data_lines AS MATERIALIZED (
    SELECT split.*, names,
           CASE WHEN len(f) < 8 THEN 'few_fields'
                WHEN NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad_pos' END AS reason
    FROM split ASOF LEFT JOIN headers
        ON split.file_name = headers.file_name AND split.line_id > headers.line_id
    WHERE NOT starts_with(line_text, '#') AND NOT {is_blank("line_text")}
),
variants AS MATERIALIZED (
    SELECT line_id, file_name, f[1] AS CHROM, f[2] AS pos_text, f[2]::BIGINT AS POS, f[3] AS ID,
           f[4] AS REF, f[5] AS ALT, f[6] AS qual_text, {parse_double("f[6]")} AS QUAL, f[7] AS "FILTER",
           f[8] AS INFO, f[9] AS format_text, f[10:] AS sample_fields, names
    FROM data_lines WHERE reason IS NULL
),
entries AS MATERIALIZED (
    SELECT line_id, file_name, place, left(piece, strpos(piece, '=') - 1) AS info_key,
           substr(piece, strpos(piece, '=') + 1) AS info_value
    FROM (
        SELECT line_id, file_name, unnest(string_split(INFO, ';')) AS piece,
               generate_subscripts(string_split(INFO, ';'), 1) AS place
        FROM variants
    )
    WHERE contains(piece, '=') AND info_value <> '.'
),
finals AS (
    SELECT line_id, info_key, arg_max(info_value, place) AS info_value FROM entries GROUP BY 1, 2
),
key_kinds AS (
    SELECT info_key, max({infer_type_rank("info_value")}) AS level, count(*) AS entry_count
    FROM entries GROUP BY info_key
),
typed AS (
    SELECT line_id, info_key,
           if(level = 1, try_cast({strip("info_value")} AS BIGINT), NULL) AS int_value,
           if(level = 2, {parse_double("info_value")}, NULL) AS float_value,
           if(level = 3, info_value, NULL) AS str_value
    FROM finals JOIN key_kinds USING (info_key)
),
calls AS (
    SELECT line_id, format_text, sample_name, arg_max(field, place) AS field
    FROM (
        SELECT line_id, format_text, unnest(names) AS sample_name, unnest(sample_fields) AS field,
               generate_subscripts(names, 1) AS place
        FROM variants
    )
    WHERE sample_name IS NOT NULL AND field IS NOT NULL
    GROUP BY 1, 2, 3
),
call_values AS (
    SELECT line_id, sample_name, format_key, arg_max(piece, place) AS format_value
    FROM (
        SELECT line_id, sample_name, unnest(string_split(format_text, ':')) AS format_key,
               unnest(string_split(field, ':')) AS piece,
               generate_subscripts(string_split(field, ':'), 1) AS place
        FROM calls
    )
    WHERE format_key IS NOT NULL AND piece IS NOT NULL
    GROUP BY 1, 2, 3
),
weights (info_key, info_value, weight) AS (VALUES {_WEIGHT_ROWS}),
verdicts AS (
    SELECT * FROM finals LEFT JOIN weights USING (info_key, info_value)
    WHERE info_key IN (SELECT info_key FROM weights)
),
scored AS (
    SELECT * FROM variants JOIN (
        SELECT line_id, {_PIVOTED_CODES}, count(*) AS predictor_count,
               sum(weight) AS sum_predictor_values
        FROM verdicts GROUP BY line_id HAVING count(weight) = count(*)
    ) USING (line_id)
),
genes AS (SELECT line_id, info_value AS gene FROM finals WHERE info_key = 'Gene.refGene')"""

VARIANT_LINES = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, file_name, CHROM, pos_text AS POS, ID, REF, ALT, qual_text AS QUAL, "FILTER", INFO,
       coalesce(listed, '') AS sample_names, coalesce(counted, 0) AS sample_count
FROM variants LEFT JOIN (
    SELECT line_id, string_agg(sample_name, ',' ORDER BY sample_name) AS listed, count(*) AS counted
    FROM calls GROUP BY line_id
) USING (line_id)
"""

SAMPLE_VALUES = f"WITH {PARSED_LINES_CTES} SELECT * FROM call_values"

SAMPLE_FIELD_TYPES = f"""
WITH {PARSED_LINES_CTES}
SELECT format_key, {type_name_for_rank("coalesce(max(level) FILTER (format_value <> '.'), 1)")}
       AS inferred_type,
       count(*) AS value_count, count(*) FILTER (format_value = '.') AS missing_count
FROM (SELECT *, {infer_type_rank("format_value")} AS level FROM call_values) GROUP BY format_key
"""

SAMPLE_CALLS = f"""
WITH {PARSED_LINES_CTES},
genotypes AS (
    SELECT sample_name, max(format_value) FILTER (format_key = 'DP') AS depth,
           regexp_split_to_array(max(format_value) FILTER (format_key = 'GT'), '[/|]') AS alleles
    FROM call_values GROUP BY line_id, sample_name
),
classified AS (
    SELECT *, CASE WHEN alleles IS NULL OR {any_mismatch("alleles", "[0-9]+")} THEN 'missing'
                   WHEN NOT {any_mismatch("alleles", "0+")} THEN 'reference'
                   WHEN len(list_distinct(alleles)) = 1 THEN 'homozygous'
                   ELSE 'heterozygous' END AS zygosity
    FROM genotypes
)
SELECT sample_name, count(*) FILTER (zygosity = 'reference') AS reference_calls,
       count(*) FILTER (zygosity = 'homozygous') AS homozygous_calls,
       count(*) FILTER (zygosity = 'heterozygous') AS heterozygous_calls,
       count(*) FILTER (zygosity = 'missing') AS missing_calls,
       avg(try_cast({strip("depth")} AS DOUBLE))
           FILTER (regexp_full_match(depth, '{SMALL_INTEGER}')) AS mean_depth
FROM classified GROUP BY sample_name
"""

LINE_ISSUES = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, file_name, reason AS issue, true AS rejected
FROM data_lines WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, file_name, 'bad_qual', false FROM variants WHERE QUAL IS NULL AND qual_text <> '.'
UNION ALL
SELECT line_id, file_name, 'no_header', false FROM variants WHERE names IS NULL
UNION ALL
SELECT line_id, file_name, 'sample_count', false
FROM variants WHERE len(names) <> len(sample_fields)
"""

RAW_INFO = f"WITH {PARSED_LINES_CTES} SELECT line_id, INFO FROM variants"

INFO_VALUES = (
    f"WITH {PARSED_LINES_CTES} SELECT DISTINCT info_key, info_value FROM entries"
)

INFO_TYPE_REGISTRY = f"""
WITH {PARSED_LINES_CTES}
SELECT info_key, {type_name_for_rank("level")} AS inferred_type, entry_count FROM key_kinds
"""

INFO_TYPES = f"SELECT info_key, inferred_type FROM ({INFO_TYPE_REGISTRY})"

INFO_TYPE_DRIFT = f"""
WITH {PARSED_LINES_CTES},
widest AS (
    SELECT * FROM (SELECT *, {infer_type_rank("info_value")} AS level FROM entries)
    QUALIFY level = max(level) OVER (PARTITION BY info_key, file_name)
)
SELECT info_key, {type_name_for_rank("level")} AS file_type, count(DISTINCT file_name) AS file_count,
       min(line_id) AS first_line_id
FROM widest GROUP BY info_key, level
QUALIFY count(*) OVER (PARTITION BY info_key) > 1
"""

EXACT_INFO_CARDINALITIES = f"""
WITH {PARSED_LINES_CTES}
SELECT info_key, count(DISTINCT line_id) AS line_count,
       count(DISTINCT info_value) AS distinct_values
FROM entries GROUP BY info_key
"""

TYPED_INFO_VALUES = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, CHROM, POS, QUAL, info_key, int_value, float_value, str_value
FROM variants JOIN typed USING (line_id)
"""

COHORT_SITE_MATCHES = f"""
WITH {PARSED_LINES_CTES}
SELECT CHROM, POS, REF, ALT, count(line_id) AS match_count, count(DISTINCT file_name) AS file_count,
       max(QUAL) AS best_qual
FROM (SELECT DISTINCT CHROM, POS, REF, ALT FROM variants WHERE file_name = '{COHORT_FILE}')
LEFT JOIN (SELECT * FROM variants WHERE file_name <> '{COHORT_FILE}') USING (CHROM, POS, REF, ALT)
GROUP BY ALL
"""

DAMAGING_LINES = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, file_name, CHROM, POS, REF, ALT, predictor_count, sum_predictor_values
FROM scored WHERE sum_predictor_values > 0
"""

PREDICTOR_CODES = f"""
WITH {PARSED_LINES_CTES}
SELECT info_key, info_value AS code,
       CASE WHEN weight IS NOT NULL THEN 'weighted'
            WHEN info_key IN (SELECT info_key FROM weights) THEN 'unknown_code'
            ELSE 'ignored_key' END AS status,
       weight, line_count
FROM (
    SELECT info_key, info_value, count(*) AS line_count
    FROM finals WHERE ends_with(info_key, '_pred') GROUP BY 1, 2
) LEFT JOIN weights USING (info_key, info_value)
"""

PREDICTOR_AGREEMENT = f"""
WITH {PARSED_LINES_CTES},
predictors AS (SELECT DISTINCT info_key FROM weights),
counted AS (SELECT * FROM verdicts WHERE line_id IN (SELECT line_id FROM scored)),
pairs AS (
    SELECT a.info_key AS predictor_a, b.info_key AS predictor_b
    FROM predictors AS a JOIN predictors AS b ON a.info_key < b.info_key
),
meetings AS (
    SELECT a.info_key AS predictor_a, b.info_key AS predictor_b,
           (a.weight > 0)::INT + (b.weight > 0)::INT AS warnings
    FROM counted AS a JOIN counted AS b USING (line_id)
)
SELECT predictor_a, predictor_b, count(warnings) AS both_present,
       count(*) FILTER (warnings = 2) AS both_harmful,
       count(*) FILTER (warnings = 0) AS both_harmless,
       (both_harmful + both_harmless) / nullif(both_present, 0) AS agreement
FROM pairs LEFT JOIN meetings USING (predictor_a, predictor_b)
GROUP BY predictor_a, predictor_b
"""

GENE_RANKING = f"""
WITH {PARSED_LINES_CTES},
sites AS (
    SELECT symbol, max(sum_predictor_values) AS score
    FROM (
        SELECT *, unnest(string_split(gene, ',')) AS symbol FROM scored JOIN genes USING (line_id)
    )
    WHERE symbol <> ''
    GROUP BY symbol, CHROM, POS, REF, ALT
)
SELECT symbol AS gene, count(*) AS site_count, count(*) FILTER (score > 0) AS damaging_sites,
       sum(score) AS total_score, rank() OVER (ORDER BY sum(score) DESC) AS gene_rank
FROM sites GROUP BY symbol
"""

SAMPLE_BURDEN = f"""
WITH {PARSED_LINES_CTES},
carried AS (
    SELECT sample_name, coalesce(max(sum_predictor_values), 0) AS score
    FROM call_values
    JOIN variants USING (line_id)
    LEFT JOIN (SELECT line_id, sum_predictor_values FROM scored) USING (line_id)
    WHERE format_key = 'GT' AND len(list_filter(
        regexp_split_to_array(format_value, '[/|]'),
        lambda x: regexp_full_match(x, '[0-9]+') AND ltrim(x, '0') <> ''
    )) > 0
    GROUP BY sample_name, CHROM, POS, REF, ALT
)
SELECT sample_name, count(score) AS carried_sites, count(*) FILTER (score > 0) AS damaging_sites,
       coalesce(sum(score), 0) AS burden
FROM (SELECT DISTINCT sample_name FROM calls) LEFT JOIN carried USING (sample_name)
GROUP BY sample_name
"""

RARE_DAMAGING_VARIANTS = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id, CHROM, POS, REF, ALT, gene, frequency, sum_predictor_values
FROM scored
LEFT JOIN genes USING (line_id)
LEFT JOIN (
    SELECT line_id, {parse_double("info_value")} AS frequency
    FROM finals WHERE info_key = 'gnomAD_genome_ALL'
) USING (line_id)
WHERE sum_predictor_values > 0 AND "FILTER" = 'PASS' AND (frequency IS NULL OR frequency < 0.01)
"""

LABELLED_SCORES = f"""
WITH {PARSED_LINES_CTES}
SELECT line_id,
       CASE WHEN info_value IN ('Pathogenic', 'Likely_pathogenic') THEN 1
            WHEN info_value IN ('Benign', 'Likely_benign') THEN 0 END::BIGINT AS label,
       POS % 4 = 0 AS held_out, sum_predictor_values
FROM scored LEFT JOIN (SELECT * FROM finals WHERE info_key = 'CLNSIG') USING (line_id)
"""

STORED_AND_REJECTED_LINES = f"""
WITH {PARSED_LINES_CTES},
spelled AS (
    SELECT line_id, string_agg(sample_name || pairs, chr(9) ORDER BY sample_name) AS sample_text
    FROM (
        SELECT line_id, sample_name,
               string_agg(':' || format_key || '=' || format_value, '' ORDER BY format_key) AS pairs
        FROM call_values GROUP BY 1, 2
    )
    GROUP BY line_id
)
SELECT line_id, file_name, 'stored' AS status, CHROM, pos_text AS POS, ID, REF, ALT,
       qual_text AS QUAL, "FILTER", INFO, coalesce(sample_text, '') AS sample_text
FROM variants LEFT JOIN spelled USING (line_id)
UNION ALL BY NAME
SELECT line_id, file_name, reason AS status, line_text AS rejected_text
FROM data_lines WHERE reason IS NOT NULL
"""

ALLELE_FREQUENCIES = f"""
WITH {PARSED_LINES_CTES},
listed AS (
    SELECT DISTINCT line_id, CHROM, POS, REF, string_split(ALT, ',') AS alleles,
           unnest(string_split(ALT, ',')) AS allele
    FROM variants
),
genotypes AS (
    SELECT line_id, sample_name, regexp_split_to_array(format_value, '[/|]') AS pieces
    FROM call_values WHERE format_key = 'GT'
),
counted AS (
    SELECT CHROM, POS, REF, allele, sample_name, len(pieces) AS ploidy,
           len(list_filter(pieces, lambda x: alleles[try_cast(x AS INTEGER)] = allele)) AS copies
    FROM listed JOIN genotypes USING (line_id)
    WHERE NOT {any_mismatch("pieces", "[0-9]+")}
          AND list_max(list_transform(pieces, lambda x: try_cast(x AS DOUBLE))) <= len(alleles)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY CHROM, POS, REF, allele, sample_name)
)
SELECT CHROM, POS, REF, allele, count(sample_name) AS called_samples,
       coalesce(sum(ploidy), 0)::BIGINT AS allele_number,
       coalesce(sum(copies), 0)::BIGINT AS allele_count, count(*) FILTER (copies > 0) AS carriers,
       sum(copies) / sum(ploidy) AS frequency
FROM (SELECT DISTINCT CHROM, POS, REF, allele FROM listed WHERE allele NOT IN ('.', ''))
LEFT JOIN counted USING (CHROM, POS, REF, allele)
GROUP BY ALL
"""
