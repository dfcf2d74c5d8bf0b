"""DuckDB SQL stating what the jobs return, to test them against an independent engine.

Each statement reads the input tables as views named like the Parquet files
(``tourism_cells``, ``indicator_cells``, ``country_codes``, ``source_files``,
``revision_feed``). The statements share common table expressions (data rows
with the period carried down, origin columns, dimensions), written here once
and composed per query. They are written from the definitions of the outputs,
not from the Spark plans, so a mistake in either shows up as a difference.
"""

from __future__ import annotations

# Unicode white space in RE2 syntax (what Python's str.isspace accepts).
WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
MONTH = r"[0-9]{4}M(0[1-9]|1[0-2])"
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def fold(x: str) -> str:
    return f"lower(regexp_replace({trim(x)}, '{WS}+', ' ', 'g'))"


def key(x: str) -> str:
    return f"regexp_replace({fold(f'strip_accents({x})')}, '[^a-z0-9 ]', '', 'g')"


def whole(x: str) -> str:
    d = f"TRY_CAST({trim(x)} AS DECIMAL(38,10))"
    return f"(CASE WHEN regexp_full_match({trim(x)}, '{NUMBER}') AND {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"


def local_number(x: str) -> str:
    sq = f"replace(regexp_replace({trim(x)}, '{WS}+', '', 'g'), ',', '.')"
    return (f"(CASE WHEN {trim(x)} <> '' AND {trim(x)} <> ':' AND regexp_full_match({sq}, '{NUMBER}') "
            f"THEN CAST({sq} AS DOUBLE) END)")


def aggregate(k: str) -> str:
    return (f"({k} LIKE '%other%' OR {k} LIKE '%druge%' OR {k} LIKE '%euro area%' OR {k} LIKE '%european union%' "
            f"OR starts_with({k}, 'country total') OR starts_with({k}, 'drzava skupaj'))")


def continent(k: str) -> str:
    return (f"(CASE WHEN {k} LIKE '%afric%' THEN 'Afrika' "
            f"WHEN {k} LIKE '%oceania%' OR {k} IN ('australia', 'new zealand') THEN 'Oceanija' "
            f"WHEN {k} LIKE '%asia%' OR {k} IN ('israel', 'japan', 'china', 'republic of korea', 'turkey') THEN 'Azija' "
            f"WHEN {k} LIKE '%america%' OR {k} IN ('brazil', 'canada', 'united states') THEN 'Amerika' "
            f"ELSE 'Evropa' END)")


def destination(x: str) -> str:
    lo = f"lower({x})"
    return (f"(CASE WHEN {x} = 'SLOVENIJA' THEN 'NACIONALNO' "
            f"WHEN {lo} LIKE '%bled%' OR {lo} LIKE '%bohinj%' OR {lo} LIKE '%kranjska gora%' OR {lo} LIKE '%bovec%' "
            f"OR {lo} LIKE '%kobarid%' THEN 'GORSKA' "
            f"WHEN {lo} LIKE '%piran%' OR {lo} LIKE '%izola%' OR {lo} LIKE '%koper%' OR {lo} LIKE '%ankaran%' "
            f"THEN 'OBMORSKA' "
            f"WHEN {lo} LIKE '%ljubljana%' OR {lo} LIKE '%maribor%' OR {lo} LIKE '%celje%' OR {lo} LIKE '%novo mesto%' "
            f"OR {lo} LIKE '%kranj%' THEN 'MESTNA' ELSE 'OSTALO' END)")


def month_key(p: str) -> str:
    return f"(TRY_CAST(substr({p}, 1, 4) AS BIGINT) * 100 + TRY_CAST(substr({p}, 6, 2) AS BIGINT))"


def measure(path: str) -> str:
    return (f"(CASE WHEN starts_with({path}, 'prihodi/') THEN 'arrivals' "
            f"WHEN starts_with({path}, 'prenocitve/') THEN 'overnights' END)")


def csv_field(x: str) -> str:
    """A CSV field: quoted, with doubled quotes, only when it holds a comma, a quote or a line break."""
    return (f"""(CASE WHEN {x} IS NULL THEN '' WHEN regexp_matches({x}, '[,"\r\n]') """
            f"""THEN '"' || replace({x}, '"', '""') || '"' ELSE {x} END)""")


# Common table expressions, in dependency order.
CTE = {
    "cells1": "SELECT * FROM tourism_cells WHERE sheet_index = 1",
    "ab": f"""SELECT file_path, row_no, col_no, cell_text,
        last_value(CASE WHEN col_no = 1 AND cell_text <> '' THEN cell_text END IGNORE NULLS) OVER (
          PARTITION BY file_path ORDER BY row_no, col_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
        ) AS period_raw
      FROM cells1 WHERE row_no >= 5 AND col_no IN (1, 2)""",
    "drows": f"""SELECT file_path, row_no, period_raw, {trim('period_raw')} AS period, {trim('cell_text')} AS location
      FROM ab WHERE col_no = 2 AND {trim('cell_text')} <> ''""",
    "ocols": f"""SELECT file_path, col_no, cell_text AS header,
        {trim(f"regexp_replace({trim('cell_text')}, '^[0-9]+[.][0-9]+{WS}+', '')")} AS origin
      FROM cells1 WHERE row_no = 3 AND col_no >= 6
        AND regexp_matches({trim('cell_text')}, '^[0-9]+[.][0-9]+{WS}+')""",
    "obs": f"""SELECT {measure('v.file_path')} AS measure, v.file_path, v.row_no, v.col_no, r.period, r.location,
        o.origin, v.cell_text
      FROM cells1 v JOIN ocols o ON o.file_path = v.file_path AND o.col_no = v.col_no
      JOIN drows r ON r.file_path = v.file_path AND r.row_no = v.row_no
      WHERE v.row_no >= 5 AND v.col_no >= 6""",
    "mcodes": f"""SELECT DISTINCT {trim('cell_text')} AS code FROM cells1
      WHERE row_no >= 5 AND col_no = 1 AND regexp_full_match({trim('cell_text')}, '{MONTH}')""",
    "span": "SELECT min(CAST(substr(code, 1, 4) AS INT)) AS lo, max(CAST(substr(code, 1, 4) AS INT)) AS hi FROM mcodes",
    "yrs_span": "SELECT unnest(range(lo, hi + 1)) AS y FROM span WHERE lo IS NOT NULL",
    "tdim": """SELECT CAST(y * 100 + m AS BIGINT) AS time_id, CAST(y AS INT) AS leto, CAST(m AS INT) AS mesec
      FROM yrs_span, (SELECT unnest(range(1, 13)) AS m) mm""",
    "locs": f"""SELECT DISTINCT {trim('cell_text')} AS name FROM cells1
      WHERE row_no >= 5 AND col_no = 2 AND {trim('cell_text')} <> ''""",
    "ldim": f"""SELECT CAST(row_number() OVER (ORDER BY name) AS INT) AS dim_lokacija_sk, name AS lokacija_naziv,
        {destination('name')} AS tip_destinacije FROM locs""",
    "rdim": """SELECT CAST(row_number() OVER (ORDER BY tip_destinacije) AS BIGINT) AS region_id, tip_destinacije
      FROM (SELECT DISTINCT tip_destinacije FROM ldim)""",
    "muni": """SELECT CAST(row_number() OVER (ORDER BY lokacija_naziv) AS BIGINT) AS municipality_id,
        lokacija_naziv AS obcina, r.region_id
      FROM ldim l LEFT JOIN rdim r USING (tip_destinacije) WHERE lokacija_naziv <> 'SLOVENIJA'""",
    "tr": "SELECT name_sl, min(name_en) AS name_en FROM country_codes WHERE name_sl IS NOT NULL GROUP BY name_sl",
    "cat0": f"""SELECT {key('name_en')} AS k, name_en, 0 AS alias FROM country_codes
      UNION ALL SELECT {key('al')} AS k, name_en, 1 AS alias FROM country_codes, unnest(aliases) AS t(al)""",
    "cat": "SELECT k, first(name_en ORDER BY alias, name_en) AS name_en FROM cat0 WHERE k <> '' GROUP BY k",
    "so": "SELECT DISTINCT origin FROM ocols WHERE origin <> ''",
    "scanon": f"""SELECT so.origin, coalesce(c.name_en, coalesce(tr.name_en, so.origin)) AS canonical
      FROM so LEFT JOIN tr ON tr.name_sl = so.origin
      LEFT JOIN cat c ON c.k = {key('coalesce(tr.name_en, so.origin)')}""",
    "ind": "SELECT * FROM indicator_cells WHERE sheet_name = 'Sheet 1'",
    "yrs": """SELECT file_path, col_no, TRY_CAST(cell_text AS INT) AS year FROM ind
      WHERE row_no = 9 AND regexp_full_match(cell_text, '[0-9]{4}')""",
    "ilab": f"""SELECT file_path, row_no, {trim('cell_text')} AS label FROM ind
      WHERE row_no >= 11 AND col_no = 1 AND {trim('cell_text')} <> '' AND {trim('cell_text')} <> ':'""",
    "ival": f"""SELECT i.file_path, i.row_no, i.col_no, y.year, i.cell_text, {local_number('i.cell_text')} AS v
      FROM ind i JOIN yrs y ON y.file_path = i.file_path AND y.col_no = i.col_no WHERE i.row_no >= 11""",
    "ivals": """SELECT l.file_path, l.row_no, l.label, v.year, v.v AS pps
      FROM ilab l JOIN ival v ON v.file_path = l.file_path AND v.row_no = l.row_no WHERE v.v IS NOT NULL""",
    "icanon": f"""SELECT l.label, coalesce(c.name_en, l.label) AS canonical
      FROM (SELECT DISTINCT label FROM ivals) l LEFT JOIN cat c ON c.k = {key('l.label')}""",
    "members": """SELECT canonical, origin AS name_sl, 1 AS surs, 0 AS euro FROM scanon
      UNION ALL SELECT canonical, NULL, 0, 1 FROM icanon""",
    "grp": """SELECT lower(canonical) AS low, first(canonical ORDER BY surs DESC, canonical) AS canonical,
        min(name_sl) AS name_sl, max(surs) AS surs, max(euro) AS euro FROM members GROUP BY lower(canonical)""",
    "odim": f"""SELECT CAST(row_number() OVER (ORDER BY ag, canonical) AS INT) AS dim_drzava_sk, * FROM (
        SELECT g.*, CAST({aggregate(key('g.canonical'))} AS INT) AS ag, {continent(key('g.canonical'))} AS continent,
          cc.iso2, cc.iso3, cc.eu_member
        FROM grp g LEFT JOIN country_codes cc ON cc.name_en = g.canonical)""",
    "rowlatest": """SELECT file_path, row_no, label, max(year) AS year, arg_max(pps, year) AS pps
      FROM ivals GROUP BY file_path, row_no, label""",
    "cpps": """SELECT lower(coalesce(c.canonical, r.label)) AS low, arg_max(r.pps, r.row_no) AS pps
      FROM rowlatest r LEFT JOIN icanon c ON c.label = r.label GROUP BY 1""",
    "cdim": """SELECT CAST(row_number() OVER (ORDER BY o.canonical) AS BIGINT) AS country_id, o.canonical AS drzava,
        CASE WHEN o.continent = 'Evropa' THEN 'Evropa' ELSE 'Izven Evrope' END AS regija_evrope, p.pps
      FROM odim o LEFT JOIN cpps p ON p.low = lower(o.canonical) WHERE o.surs = 1 AND o.ag = 0""",
    "clook": "SELECT tr.name_sl AS origin, c.country_id FROM tr JOIN cdim c ON c.drzava = tr.name_en",
    "keyed": f"""SELECT o.measure, {month_key('o.period')} AS time_id, m.municipality_id, c.country_id,
        {whole('o.cell_text')} AS value
      FROM obs o JOIN muni m ON m.obcina = o.location JOIN clook c ON c.origin = o.origin
      WHERE o.measure IS NOT NULL AND regexp_full_match(o.period, '{MONTH}')
        AND {month_key('o.period')} IN (SELECT time_id FROM tdim) AND {whole('o.cell_text')} IS NOT NULL""",
    "model": """SELECT measure, time_id, municipality_id, country_id, min(value) AS value
      FROM keyed GROUP BY measure, time_id, municipality_id, country_id""",
    "fact": """SELECT time_id, country_id, municipality_id,
        max(CASE WHEN measure = 'arrivals' THEN value END) AS arrivals,
        max(CASE WHEN measure = 'overnights' THEN value END) AS overnights
      FROM model GROUP BY time_id, country_id, municipality_id""",
    "hdrnames": f"""SELECT DISTINCT {trim(f"regexp_replace({trim('cell_text')}, '^[0-9]+([.][0-9]+)?{WS}+', '')")} AS name
      FROM cells1 WHERE row_no = 3 AND col_no >= 6 AND {trim('cell_text')} <> ''""",
    "indnames": "SELECT DISTINCT cell_text AS name FROM ind WHERE row_no >= 11 AND col_no = 1",
    "srcnames": "SELECT name FROM hdrnames UNION SELECT name FROM indnames",
    "canon": f"""SELECT n.name, coalesce(tr.name_en, {trim('n.name')}) AS translated,
        coalesce(c.name_en, tr.name_en, {trim('n.name')}) AS canonical
      FROM srcnames n LEFT JOIN tr ON tr.name_sl = {trim('n.name')}
      LEFT JOIN cat c ON c.k = {key(f"coalesce(tr.name_en, {trim('n.name')})")}""",
    "cal": f"""SELECT CAST(row_number() OVER (ORDER BY leto, mesec NULLS FIRST) AS INT) AS dim_cas_sk,
        CAST(leto * 100 + coalesce(mesec, 0) AS INT) AS cas_id,
        CASE WHEN mesec IS NULL THEN CAST(leto AS VARCHAR) ELSE CAST(leto AS VARCHAR) || 'M' || lpad(CAST(mesec AS VARCHAR), 2, '0') END
          AS oznaka_casa,
        CAST(leto AS INT) AS leto, CAST(mesec AS INT) AS mesec,
        ['Januar', 'Februar', 'Marec', 'April', 'Maj', 'Junij', 'Julij', 'Avgust', 'September', 'Oktober', 'November',
         'December'][mesec] AS naziv_meseca,
        CAST((mesec - 1) // 3 + 1 AS INT) AS kvartal,
        CASE WHEN mesec IS NULL THEN NULL WHEN mesec IN (12, 1, 2) THEN 'Zima' WHEN mesec IN (3, 4, 5) THEN 'Pomlad'
             WHEN mesec IN (6, 7, 8) THEN 'Poletje' ELSE 'Jesen' END AS sezona,
        CASE WHEN mesec IS NULL THEN 'LETO' ELSE 'MESEC' END AS granularnost
      FROM (SELECT leto, mesec FROM tdim
            UNION ALL SELECT DISTINCT y, NULL FROM (SELECT CAST(substr(code, 1, 4) AS INT) AS y FROM mcodes
                                                   UNION SELECT year FROM yrs))""",
    "rev": f"""SELECT DISTINCT revision_id, batch_no, received_at,
        CASE lower({trim('measure')}) WHEN 'prihodi' THEN 'arrivals' WHEN 'prenocitve' THEN 'overnights' END AS m,
        period, {trim('location')} AS loc,
        {trim(f"regexp_replace({trim('origin')}, '^[0-9]+[.][0-9]+{WS}+', '')")} AS org,
        {trim('value_text')} AS vt FROM revision_feed""",
    "revk": f"""SELECT r.*, CASE WHEN regexp_full_match(r.period, '{MONTH}') THEN {month_key('r.period')} END AS time_id,
        mu.municipality_id, cl.country_id,
        CASE WHEN r.m IS NULL THEN 'bad_measure'
             WHEN NOT regexp_full_match(r.period, '{MONTH}') OR {month_key('r.period')} NOT IN (SELECT time_id FROM tdim)
               THEN 'bad_period'
             WHEN mu.municipality_id IS NULL THEN 'unknown_location'
             WHEN cl.country_id IS NULL THEN 'unknown_origin'
             WHEN r.vt IS NULL OR (r.vt NOT IN ('z', '-') AND {whole('r.vt')} IS NULL) THEN 'bad_value' END AS reason,
        CASE WHEN r.vt NOT IN ('z', '-') THEN {whole('r.vt')} END AS value
      FROM rev r LEFT JOIN muni mu ON mu.obcina = r.loc LEFT JOIN clook cl ON cl.origin = r.org""",
    "revwin": """SELECT time_id, country_id, municipality_id,
        bool_or(m = 'arrivals') AS has_a, max(CASE WHEN m = 'arrivals' THEN value END) AS a,
        bool_or(m = 'overnights') AS has_o, max(CASE WHEN m = 'overnights' THEN value END) AS o
      FROM (SELECT *, row_number() OVER (PARTITION BY time_id, country_id, municipality_id, m
                                         ORDER BY received_at DESC, revision_id DESC) AS rk
            FROM revk WHERE reason IS NULL) WHERE rk = 1
      GROUP BY time_id, country_id, municipality_id""",
    "kobs": f"""SELECT o.measure, o.file_path, {whole('o.cell_text')} AS value, mu.municipality_id, cl.country_id,
        CASE WHEN regexp_full_match(o.period, '{MONTH}') AND {month_key('o.period')} IN (SELECT time_id FROM tdim)
          THEN {month_key('o.period')} END AS time_id
      FROM obs o LEFT JOIN muni mu ON mu.obcina = o.location LEFT JOIN clook cl ON cl.origin = o.origin
      WHERE o.measure IS NOT NULL""",
    "lind": """SELECT v.row_no, v.year, v.label,
        CAST(c.dim_cas_sk AS BIGINT) AS dim_cas_sk, CAST(o.dim_drzava_sk AS BIGINT) AS dim_drzava_sk,
        CAST(NULL AS BIGINT) AS dim_lokacija_sk, v.pps
      FROM ivals v LEFT JOIN cal c ON c.leto = v.year AND c.granularnost = 'LETO'
      LEFT JOIN odim o ON o.canonical = v.label""",
    "stg": f"""SELECT o.measure, o.file_path, o.row_no, o.col_no, CAST(c.dim_cas_sk AS BIGINT) AS dim_cas_sk,
        CAST(l.dim_lokacija_sk AS BIGINT) AS dim_lokacija_sk, CAST(d.dim_drzava_sk AS BIGINT) AS dim_drzava_sk,
        {whole('o.cell_text')} AS value
      FROM obs o LEFT JOIN cal c ON c.oznaka_casa = o.period AND c.granularnost = 'MESEC'
      LEFT JOIN ldim l ON l.lokacija_naziv = o.location
      LEFT JOIN odim d ON d.name_sl = o.origin
      WHERE o.measure IS NOT NULL AND {whole('o.cell_text')} IS NOT NULL""",
}


def with_ctes(*names: str) -> str:
    """A WITH clause holding the named expressions and everything they depend on, in order."""
    wanted: list[str] = []

    def need(n: str) -> None:
        if n in wanted:
            return
        body = CTE[n]
        for other in CTE:
            if other != n and other in _deps(body):
                need(other)
        wanted.append(n)

    for n in names:
        need(n)
    return "WITH " + ",\n".join(f"{n} AS ({CTE[n]})" for n in wanted) + "\n"


def _deps(body: str) -> set[str]:
    import re

    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", body))
    return {n for n in CTE if n in words}


QUERIES: dict[str, str] = {
    "build_fact": with_ctes("fact") + "SELECT * FROM fact",
    "load_measures_model": with_ctes("model") + "SELECT * FROM model",
    "preview_fact": with_ctes("fact") + "SELECT * FROM fact ORDER BY time_id, country_id, municipality_id LIMIT 10",
    "build_time": with_ctes("tdim") + f"""SELECT time_id, leto, mesec, CAST((mesec - 1) // 3 + 1 AS INT) AS kvartal,
        CASE WHEN mesec IN (12, 1, 2) THEN 'Zima' WHEN mesec IN (3, 4, 5) THEN 'Pomlad'
             WHEN mesec IN (6, 7, 8) THEN 'Poletje' ELSE 'Jesen' END AS sezona FROM tdim""",
    "build_locations": with_ctes("ldim") + """SELECT dim_lokacija_sk,
        'LOK_' || lpad(CAST(dim_lokacija_sk AS VARCHAR), CAST(greatest(5, length(CAST(dim_lokacija_sk AS VARCHAR))) AS INT), '0')
          AS lokacija_id,
        lokacija_naziv, CASE WHEN lokacija_naziv = 'SLOVENIJA' THEN 'DRZAVA' ELSE 'OBCINA' END AS nivo,
        'Slovenija' AS drzava, CAST(NULL AS VARCHAR) AS statisticna_regija, tip_destinacije FROM ldim""",
    "build_regions": with_ctes("rdim") + "SELECT region_id, tip_destinacije AS regija, tip_destinacije FROM rdim",
    "build_municipalities": with_ctes("muni") + "SELECT municipality_id, obcina, region_id FROM muni",
    "build_flat_locations": with_ctes("ldim") + """SELECT CAST(row_number() OVER (ORDER BY lokacija_naziv) AS BIGINT)
        AS location_id, lokacija_naziv AS obcina, tip_destinacije AS regija, tip_destinacije
      FROM ldim WHERE lokacija_naziv <> 'SLOVENIJA'""",
    "classify_destinations": with_ctes("ldim") + """SELECT lokacija_naziv AS location, tip_destinacije,
        CASE WHEN lokacija_naziv = 'SLOVENIJA' THEN 'DRZAVA' ELSE 'OBCINA' END AS nivo FROM ldim""",
    "build_countries": with_ctes("cdim") + """SELECT country_id, drzava, regija_evrope, CAST(pps AS DOUBLE) AS pps,
        CAST(pps AS DOUBLE) AS gdp_per_capita FROM cdim""",
    "build_origins": with_ctes("odim") + """SELECT dim_drzava_sk,
        'DRZ_' || lpad(CAST(dim_drzava_sk AS VARCHAR), CAST(greatest(4, length(CAST(dim_drzava_sk AS VARCHAR))) AS INT), '0')
          AS drzava_id,
        canonical AS drzava_kanonicna, name_sl AS drzava_naziv_sl, canonical AS drzava_naziv_en,
        CAST(surs AS INT) AS source_surs, CAST(euro AS INT) AS source_eurostat,
        CASE WHEN ag = 0 THEN iso2 END AS iso2, CASE WHEN ag = 0 THEN iso3 END AS iso3,
        CASE WHEN eu_member THEN 'DA' WHEN ag = 1 THEN 'NEZNANO' ELSE 'NE' END AS eu_clanica,
        continent AS regija_izvora, ag AS je_agregat FROM odim""",
    "build_origin_regions": with_ctes("odim") + """SELECT CAST(row_number() OVER (ORDER BY continent) AS INT)
        AS dim_regija_sk, 'REG_' || lpad(CAST(row_number() OVER (ORDER BY continent) AS VARCHAR), 3, '0') AS regija_id,
        continent AS regija_izvora FROM (SELECT DISTINCT continent FROM odim)""",
    "fill_down_periods": with_ctes("cells1") + """SELECT file_path, row_no,
        last_value(a IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY row_no
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
      FROM (SELECT file_path, row_no, max(CASE WHEN col_no = 1 AND cell_text <> '' THEN cell_text END) AS a
            FROM cells1 WHERE row_no >= 5 GROUP BY file_path, row_no)""",
    "list_header_members": with_ctes("cells1") + f"""SELECT file_path, col_no, cell_text AS header,
        {trim(f"regexp_replace({trim('cell_text')}, '^[0-9]+([.][0-9]+)?{WS}+', '')")} AS origin
      FROM cells1 WHERE row_no = 3 AND col_no >= 6 AND {trim('cell_text')} <> ''""",
    "indicator_years": with_ctes("yrs") + "SELECT file_path, col_no, year FROM yrs",
    "parse_indicator_values": with_ctes("ival") + "SELECT row_no, col_no, cell_text, v AS value FROM ival",
    "latest_indicator": with_ctes("rowlatest") + """SELECT label, arg_max(year, row_no) AS year,
        arg_max(pps, row_no) AS pps FROM rowlatest GROUP BY label""",
    "parse_count_cells": with_ctes("cells1") + f"""SELECT file_path, row_no, col_no, {whole('cell_text')} AS count
      FROM cells1 WHERE row_no >= 5 AND col_no >= 3""",
    "parse_periods": with_ctes("cells1") + f"""SELECT code,
        CASE WHEN ok THEN CAST(substr(code, 1, 4) AS INT) END AS year,
        CASE WHEN ok THEN CAST(substr(code, 6, 2) AS INT) END AS month,
        CASE WHEN ok THEN {month_key('code')} END AS period_key,
        CASE WHEN ok THEN CAST((CAST(substr(code, 6, 2) AS INT) - 1) // 3 + 1 AS INT) END AS quarter,
        CASE WHEN NOT ok THEN NULL WHEN substr(code, 6, 2) IN ('12', '01', '02') THEN 'Zima'
             WHEN substr(code, 6, 2) IN ('03', '04', '05') THEN 'Pomlad'
             WHEN substr(code, 6, 2) IN ('06', '07', '08') THEN 'Poletje' ELSE 'Jesen' END AS season,
        CASE WHEN ok THEN ['Januar', 'Februar', 'Marec', 'April', 'Maj', 'Junij', 'Julij', 'Avgust', 'September',
          'Oktober', 'November', 'December'][CAST(substr(code, 6, 2) AS INT)] END AS month_name
      FROM (SELECT DISTINCT {trim('cell_text')} AS code, regexp_full_match({trim('cell_text')}, '{MONTH}') AS ok
            FROM cells1 WHERE row_no >= 5 AND col_no = 1 AND {trim('cell_text')} <> '')""",
    "report_unreadable_files": """SELECT s.file_path,
        CASE WHEN starts_with(string_split(s.file_path, '/')[-1], '~$') THEN 'lock'
             WHEN NOT ends_with(lower(s.file_path), '.xlsx') THEN 'not_workbook' ELSE 'unreadable' END AS kind,
        s.length, s.modified_at
      FROM source_files s
      WHERE s.file_path NOT IN (SELECT file_path FROM tourism_cells UNION SELECT file_path FROM indicator_cells)""",
    "duplicate_observations": with_ctes("obs") + f"""SELECT measure, period, location, origin,
        count(*) AS copies, count(DISTINCT file_path) AS files, min({trim('cell_text')}) = max({trim('cell_text')}) AS agree
      FROM obs WHERE measure IS NOT NULL GROUP BY measure, period, location, origin HAVING count(*) > 1""",
    "quarantine_bad_values": with_ctes("obs") + f"""SELECT file_path, row_no, col_no, cell_text,
        CASE WHEN regexp_full_match({trim('cell_text')}, '{NUMBER}') THEN 'value'
             WHEN {trim('cell_text')} IN ('z', '-') THEN 'missing' ELSE 'rejected' END AS status FROM obs""",
    "profile_fact": with_ctes("fact") + """SELECT column_name, rows, non_null FROM (
        SELECT 'time_id' AS column_name, count(*) AS rows, count(time_id) AS non_null FROM fact
        UNION ALL SELECT 'country_id', count(*), count(country_id) FROM fact
        UNION ALL SELECT 'municipality_id', count(*), count(municipality_id) FROM fact
        UNION ALL SELECT 'arrivals', count(*), count(arrivals) FROM fact
        UNION ALL SELECT 'overnights', count(*), count(overnights) FROM fact)""",
    "missing_location_months": with_ctes("muni", "tdim", "drows") + f"""SELECT ms.measure, m.municipality_id, t.time_id
      FROM (SELECT 'arrivals' AS measure UNION ALL SELECT 'overnights') ms, muni m, tdim t
      WHERE NOT EXISTS (
        SELECT 1 FROM drows r WHERE {measure('r.file_path')} = ms.measure AND r.location = m.obcina
          AND regexp_full_match(r.period, '{MONTH}') AND {month_key('r.period')} = t.time_id)""",
    "national_total_check": with_ctes("obs", "model", "clook") + f"""SELECT n.measure, n.period, n.origin, n.national,
        CASE WHEN c.country_id IS NOT NULL THEN coalesce(s.total, 0) END AS municipal_sum,
        n.national - CASE WHEN c.country_id IS NOT NULL THEN coalesce(s.total, 0) END AS difference
      FROM (SELECT measure, period, origin, max({whole('cell_text')}) AS national FROM obs
            WHERE location = 'SLOVENIJA' AND measure IS NOT NULL AND {whole('cell_text')} IS NOT NULL
            GROUP BY measure, period, origin) n
      LEFT JOIN clook c ON c.origin = n.origin
      LEFT JOIN (SELECT measure, time_id, country_id, sum(value) AS total FROM model
                 GROUP BY measure, time_id, country_id) s
        ON s.measure = n.measure AND s.country_id = c.country_id
       AND regexp_full_match(n.period, '{MONTH}') AND s.time_id = {month_key('n.period')}""",
    "build_calendar": with_ctes("cal") + "SELECT * FROM cal",
    "business_ids": with_ctes("odim", "ldim") + """SELECT kind, sk,
        kind || '_' || lpad(CAST(sk AS VARCHAR), CAST(greatest(w, length(CAST(sk AS VARCHAR))) AS INT), '0') AS code
      FROM (SELECT 'DRZ' AS kind, dim_drzava_sk AS sk, 4 AS w FROM odim
            UNION ALL SELECT 'LOK', dim_lokacija_sk, 5 FROM ldim)""",
    "normalize_name_keys": with_ctes("srcnames") + f"""SELECT name, {trim('name')} AS trimmed, {fold('name')} AS folded,
        {key('name')} AS match_key
      FROM (SELECT name FROM srcnames UNION SELECT name_en FROM country_codes
            UNION SELECT al FROM country_codes, unnest(aliases) AS t(al))""",
    "canonical_country_names": with_ctes("canon") + """SELECT name, translated, canonical,
        canonical IN (SELECT name_en FROM country_codes) AS matched FROM canon""",
    "classify_aggregates": with_ctes("canon") + f"""SELECT name, canonical, {aggregate(key('canonical'))} AS is_aggregate
      FROM canon""",
    "classify_continents": with_ctes("canon") + f"""SELECT canonical, {continent(key('canonical'))} AS continent,
        CASE WHEN {continent(key('canonical'))} = 'Evropa' THEN 'Evropa' ELSE 'Izven Evrope' END AS europe_label
      FROM (SELECT DISTINCT canonical FROM canon)""",
    "country_attributes": with_ctes("canon") + f"""SELECT d.canonical,
        CASE WHEN NOT {aggregate(key('d.canonical'))} THEN cc.iso2 END AS iso2,
        CASE WHEN NOT {aggregate(key('d.canonical'))} THEN cc.iso3 END AS iso3,
        CASE WHEN cc.eu_member THEN 'DA' WHEN {aggregate(key('d.canonical'))} THEN 'NEZNANO' ELSE 'NE' END AS eu_clanica
      FROM (SELECT DISTINCT canonical FROM canon) d LEFT JOIN country_codes cc ON cc.name_en = d.canonical""",
    "cross_tab_totals_check": with_ctes("cells1", "drows", "ocols") + f"""SELECT file_path, row_no,
        CASE WHEN total <> domestic + "foreign" THEN 'total' WHEN known > "foreign" THEN 'over'
             WHEN hidden = 0 AND known <> "foreign" THEN 'foreign' END AS problem,
        total, "foreign", known AS origins_known
      FROM (SELECT v.file_path, v.row_no,
              max(CASE WHEN {trim('h.cell_text')} = '0 Država - SKUPAJ' THEN {whole('v.cell_text')} END) AS total,
              max(CASE WHEN {trim('h.cell_text')} = '1 DOMAČI' THEN {whole('v.cell_text')} END) AS domestic,
              max(CASE WHEN {trim('h.cell_text')} = '2 TUJI' THEN {whole('v.cell_text')} END) AS "foreign",
              coalesce(sum(CASE WHEN o.col_no IS NOT NULL THEN {whole('v.cell_text')} END), 0) AS known,
              count(CASE WHEN o.col_no IS NOT NULL AND {trim('v.cell_text')} = 'z' THEN 1 END) AS hidden
            FROM cells1 v
            JOIN drows r ON r.file_path = v.file_path AND r.row_no = v.row_no
            LEFT JOIN cells1 h ON h.file_path = v.file_path AND h.col_no = v.col_no AND h.row_no = 3
            LEFT JOIN ocols o ON o.file_path = v.file_path AND o.col_no = v.col_no
            WHERE v.row_no >= 5 AND v.col_no >= 3
            GROUP BY v.file_path, v.row_no)
      WHERE total <> domestic + "foreign" OR known > "foreign" OR (hidden = 0 AND known <> "foreign")""",
    "quarantine_revisions": with_ctes("revk") + "SELECT revision_id, batch_no, reason FROM revk WHERE reason IS NOT NULL",
    "upsert_revisions": with_ctes("fact", "revwin") + """SELECT
        coalesce(f.time_id, w.time_id) AS time_id, coalesce(f.country_id, w.country_id) AS country_id,
        coalesce(f.municipality_id, w.municipality_id) AS municipality_id,
        CASE WHEN w.has_a THEN w.a ELSE f.arrivals END AS arrivals,
        CASE WHEN w.has_o THEN w.o ELSE f.overnights END AS overnights
      FROM fact f FULL JOIN revwin w ON f.time_id = w.time_id AND f.country_id = w.country_id
        AND f.municipality_id = w.municipality_id""",
    "dropped_rows_report": with_ctes("kobs", "drows", "ocols") + """SELECT measure, reason, CAST(sum(n) AS BIGINT) AS observations
      FROM (
        SELECT measure, CASE WHEN value IS NULL THEN 'missing_value' WHEN time_id IS NULL THEN 'bad_period'
                             WHEN municipality_id IS NULL THEN 'unknown_location'
                             WHEN country_id IS NULL THEN 'unknown_origin' END AS reason, count(*) AS n
        FROM kobs GROUP BY ALL HAVING reason IS NOT NULL
        UNION ALL
        SELECT measure, 'kept', count(DISTINCT (time_id, municipality_id, country_id)) FROM kobs
        WHERE value IS NOT NULL AND time_id IS NOT NULL AND municipality_id IS NOT NULL AND country_id IS NOT NULL
        GROUP BY measure
        UNION ALL
        SELECT measure, 'duplicate', count(*) - count(DISTINCT (time_id, municipality_id, country_id)) FROM kobs
        WHERE value IS NOT NULL AND time_id IS NOT NULL AND municipality_id IS NOT NULL AND country_id IS NOT NULL
        GROUP BY measure
        UNION ALL
        SELECT g.measure, 'missing_value', g.n - coalesce(p.n, 0) FROM (
            SELECT c.measure, sum(r.n * c.n) AS n
            FROM (SELECT file_path, count(*) AS n FROM drows GROUP BY file_path) r
            JOIN (SELECT file_path, CASE WHEN starts_with(file_path, 'prihodi/') THEN 'arrivals'
                                         WHEN starts_with(file_path, 'prenocitve/') THEN 'overnights' END AS measure,
                         count(*) AS n FROM ocols GROUP BY file_path) c USING (file_path)
            WHERE c.measure IS NOT NULL GROUP BY c.measure) g
        LEFT JOIN (SELECT measure, count(*) AS n FROM kobs GROUP BY measure) p USING (measure))
      GROUP BY measure, reason HAVING sum(n) > 0""",
    "load_indicator": with_ctes("lind") + "SELECT * FROM lind",
    "load_measures_staging": with_ctes("stg") + "SELECT * FROM stg",
    "build_mixed_fact": with_ctes("stg", "lind") + """SELECT
        coalesce(b.dim_cas_sk, p.dim_cas_sk) AS dim_cas_sk, coalesce(b.dim_lokacija_sk, p.dim_lokacija_sk) AS dim_lokacija_sk,
        coalesce(b.dim_drzava_sk, p.dim_drzava_sk) AS dim_drzava_sk, b.prihodi, b.prenocitve, p.pps
      FROM (SELECT coalesce(a.dim_cas_sk, o.dim_cas_sk) AS dim_cas_sk,
                   coalesce(a.dim_lokacija_sk, o.dim_lokacija_sk) AS dim_lokacija_sk,
                   coalesce(a.dim_drzava_sk, o.dim_drzava_sk) AS dim_drzava_sk, a.value AS prihodi, o.value AS prenocitve
            FROM (SELECT * FROM stg WHERE measure = 'arrivals') a
            FULL JOIN (SELECT * FROM stg WHERE measure = 'overnights') o
              ON a.dim_cas_sk IS NOT DISTINCT FROM o.dim_cas_sk AND a.dim_lokacija_sk IS NOT DISTINCT FROM o.dim_lokacija_sk
             AND a.dim_drzava_sk IS NOT DISTINCT FROM o.dim_drzava_sk) b
      FULL JOIN lind p ON b.dim_cas_sk IS NOT DISTINCT FROM p.dim_cas_sk
        AND b.dim_lokacija_sk IS NOT DISTINCT FROM p.dim_lokacija_sk AND b.dim_drzava_sk IS NOT DISTINCT FROM p.dim_drzava_sk""",
    "unmatched_origins": with_ctes("ocols", "clook", "canon") + f"""SELECT u.origin,
        {aggregate(key('cn.canonical'))} AS is_aggregate, coalesce(n.cells, 0) AS cells
      FROM (SELECT DISTINCT origin FROM ocols WHERE origin NOT IN (SELECT origin FROM clook)) u
      LEFT JOIN canon cn ON cn.name = u.origin
      LEFT JOIN (SELECT o.origin, count(*) AS cells FROM ocols o JOIN cells1 v
                   ON v.file_path = o.file_path AND v.col_no = o.col_no AND v.row_no >= 5
                 GROUP BY o.origin) n ON n.origin = u.origin""",
    "indicator_wide": with_ctes("ind", "yrs") + f"""PIVOT (
        SELECT l.row_no, l.label, 'pps_' || CAST(y.year AS VARCHAR) AS y, c.cell_text
        FROM (SELECT file_path, row_no, {trim('cell_text')} AS label FROM ind
              WHERE row_no >= 11 AND col_no = 1 AND {trim('cell_text')} <> '') l
        JOIN yrs y ON y.file_path = l.file_path
        LEFT JOIN ind c ON c.file_path = l.file_path AND c.row_no = l.row_no AND c.col_no = y.col_no
      ) ON y USING max(cell_text) GROUP BY row_no, label""",
    "append_measures_ordered": with_ctes("drows") + """SELECT CAST(row_number() OVER (
          ORDER BY CASE source WHEN 'prenocitve' THEN 0 ELSE 1 END, file_path, row_no) AS BIGINT) AS seq,
        source, file_path, row_no, period, location
      FROM (SELECT CASE WHEN starts_with(file_path, 'prenocitve/') THEN 'prenocitve'
                        WHEN starts_with(file_path, 'prihodi/') THEN 'prihodi' END AS source,
                   file_path, row_no, period, location FROM drows)
      WHERE source IS NOT NULL""",
    "export_countries_csv": with_ctes("cdim") + f"""SELECT CAST(1 AS BIGINT) AS line_no,
        'country_id,drzava,regija_evrope,pps,gdp_per_capita' AS line
      UNION ALL
      SELECT CAST(row_number() OVER (ORDER BY country_id) + 1 AS BIGINT),
        CAST(country_id AS VARCHAR) || ',' || {csv_field('drzava')} || ',' || {csv_field('regija_evrope')} || ','
          || coalesce(printf('%.2f', pps), '') || ',' || coalesce(printf('%.2f', pps), '')
      FROM cdim""",
    "build_seasons": with_ctes("cal") + """SELECT CAST(row_number() OVER (ORDER BY r) AS INT) AS dim_sezona_sk,
        'SEZ_' || lpad(CAST(row_number() OVER (ORDER BY r) AS VARCHAR), 2, '0') AS sezona_id, sezona, meseci
      FROM (SELECT DISTINCT sezona,
              CASE sezona WHEN 'Zima' THEN 1 WHEN 'Pomlad' THEN 2 WHEN 'Poletje' THEN 3 ELSE 4 END AS r,
              CASE sezona WHEN 'Zima' THEN '12,1,2' WHEN 'Pomlad' THEN '3,4,5' WHEN 'Poletje' THEN '6,7,8'
                          ELSE '9,10,11' END AS meseci
            FROM cal WHERE sezona IS NOT NULL)""",
    "validate_workbooks": with_ctes("cells1", "ab", "ocols") + f"""SELECT file_path, 'missing_header' AS problem,
        3 AS row_no, CAST(NULL AS VARCHAR) AS detail
      FROM (SELECT DISTINCT file_path FROM cells1) WHERE file_path NOT IN (SELECT file_path FROM ocols)
      UNION ALL
      SELECT file_path, CASE WHEN period_raw IS NULL THEN 'no_period' ELSE 'bad_period' END, row_no, NULL
      FROM (SELECT file_path, row_no, max(CASE WHEN col_no = 2 THEN {trim('cell_text')} END) AS b,
                   max(period_raw) AS period_raw FROM ab GROUP BY file_path, row_no)
      WHERE b <> '' AND (period_raw IS NULL OR NOT regexp_full_match({trim('period_raw')}, '{MONTH}'))
      UNION ALL
      SELECT file_path, 'header_whitespace', 3, CAST(col_no AS VARCHAR) FROM cells1
      WHERE row_no = 3 AND cell_text <> {trim('cell_text')}""",
    "export_fact_csv": with_ctes("fact") + """SELECT CAST(1 AS BIGINT) AS line_no,
        'time_id,country_id,municipality_id,prihodi,prenocitve' AS line
      UNION ALL
      SELECT CAST(row_number() OVER (ORDER BY time_id, country_id, municipality_id) + 1 AS BIGINT),
        CAST(time_id AS VARCHAR) || ',' || CAST(country_id AS VARCHAR) || ',' || CAST(municipality_id AS VARCHAR) || ','
          || coalesce(CAST(arrivals AS VARCHAR), '') || ',' || coalesce(CAST(overnights AS VARCHAR), '')
      FROM fact""",
}

# Two incremental runs end where one full build does; the warehouse run reports the row
# count of each table it builds.
QUERIES["refresh_changed_workbooks"] = QUERIES["build_fact"]
WAREHOUSE_TABLES = ("build_calendar", "build_origins", "build_locations", "build_seasons", "build_origin_regions",
                    "build_time", "build_countries", "build_flat_locations", "build_regions",
                    "build_municipalities", "build_fact", "build_mixed_fact")
QUERIES["build_warehouse"] = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM ({QUERIES[t]})" for t in WAREHOUSE_TABLES
)
# Staging locations written as CSV and read back come back unchanged, in key order.
QUERIES["reload_staging_csv"] = (
    "SELECT CAST(dim_lokacija_sk AS BIGINT) AS file_order, * FROM (" + QUERIES["build_locations"] + ")"
)
