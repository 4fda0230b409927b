"""Reference SQL for the jobs, runnable in DuckDB over the same tables.

These statements restate what each job computes, as plain SQL over tables
registered under their own names, so the tests can compare the distributed
jobs with an independent single-node answer.  Rank loops are unrolled, one
materialised CTE per step; the stop test of converging runs is evaluated
for every step and the first step without movement is selected.

Each constant is named for what it computes; :func:`statements` maps the
job names to them.
"""

from __future__ import annotations

# ----------------------------------------------------------------- edge sources

LATEST_FLIGHTS = """latest AS MATERIALIZED (
  SELECT * FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY ingested_at DESC) = 1)"""

FLIGHT_EDGE_ROWS = LATEST_FLIGHTS + """,
e AS MATERIALIZED (
  SELECT origin_airport_id AS src, dest_airport_id AS dst, fl_date, carrier, flight_id
  FROM latest WHERE dest_airport_id IS NOT NULL)"""

PRIOR = """prior AS (SELECT airport_id AS id, rank FROM prior_ranks)"""

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _field(i: int) -> str:
    return _TRIM.format(x=f"string_split(line, ',')[{i + 1}]")


def _int_or_null(x: str) -> str:
    return f"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS INTEGER) END"


def _csv_lines(where: str = "TRUE") -> str:
    return f"""lines AS MATERIALIZED (
  SELECT file, line_no, line, len(string_split(line, ',')) AS nf,
         {_field(3)} AS f3, {_field(4)} AS f4
  FROM flight_lines
  WHERE line_no <> 0 AND {_TRIM.format(x='line')} <> '' AND {where}),
classified AS MATERIALIZED (
  SELECT *, {_int_or_null('f3')} AS i3, {_int_or_null('f4')} AS i4 FROM lines)"""


def _csv_int_edges(where: str = "TRUE") -> str:
    return _csv_lines(where) + """,
e AS MATERIALIZED (
  SELECT file, line_no, i3 AS src, i4 AS dst FROM classified
  WHERE nf >= 5 AND i3 IS NOT NULL AND i4 IS NOT NULL)"""


def _csv_text_edges(where: str = "TRUE") -> str:
    return _csv_lines(where) + """,
e AS MATERIALIZED (
  SELECT file, line_no, f3 AS src, f4 AS dst FROM classified
  WHERE nf >= 5 AND f3 <> '' AND f4 <> '')"""


DECEMBER = "file LIKE '2030-12/%'"

# --------------------------------------------------------------- rank unrolling


def rank_steps(
    steps: int,
    keys: tuple[str, ...] = (),
    init: str = "uniform",
    teleport: str = "uniform",
    damping: float = 0.85,
    jump: float = 0.15,
    seeds: str = "SELECT DISTINCT {k}src AS id FROM e",
    start: str | None = None,
    tol: float | None = None,
) -> str:
    """CTEs ``n, w, r0 .. r<steps>`` (and ``c1..`` with a tolerance) over an edge CTE ``e``."""
    kc = "".join(f"{k}, " for k in keys)
    on = "".join(f"w.{k} = r.{k} AND " for k in keys)
    gk = "".join(f"w.{k}, " for k in keys)
    using = "".join(f"{k}, " for k in keys)
    parts = [f"s AS MATERIALIZED ({seeds.format(k=kc)})"]
    if keys:
        parts.append(f"n AS MATERIALIZED (SELECT {kc}count(*)::DOUBLE AS n FROM s GROUP BY {', '.join(keys)})")
        n_of = "n.n"
        join_n = f" JOIN n USING ({', '.join(keys)})"
        step_n = " JOIN n ON " + " AND ".join(f"n.{k} = w.{k}" for k in keys)
    else:
        parts.append("n AS MATERIALIZED (SELECT count(*)::DOUBLE AS n FROM s)")
        n_of = "(SELECT n FROM n)"
        join_n = ""
        step_n = ""
    parts.append(
        f"w AS MATERIALIZED (SELECT {kc}src, dst, count(*)::DOUBLE / sum(count(*)) "
        f"OVER (PARTITION BY {kc}src) AS p FROM e GROUP BY {kc}src, dst)"
    )
    if start is not None:
        parts.append(f"r0 AS MATERIALIZED ({start})")
    elif init == "uniform":
        parts.append(f"r0 AS MATERIALIZED (SELECT {kc}id, 1.0::DOUBLE / {n_of} AS rank FROM s{join_n})")
    else:
        parts.append(f"r0 AS MATERIALIZED (SELECT {kc}id, 1.0::DOUBLE AS rank FROM s)")
    tele = f"{jump!r}::DOUBLE / {n_of}" if teleport == "uniform" else f"{jump!r}::DOUBLE"
    for i in range(1, steps + 1):
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT {gk}w.dst AS id, {tele} + {damping!r}::DOUBLE * sum(r.rank * w.p) AS rank "
            f"FROM w JOIN r{i - 1} r ON {on}w.src = r.id{step_n} "
            f"GROUP BY {gk}w.dst{', n.n' if keys else ''})"
        )
        if tol is not None:
            parts.append(
                f"c{i} AS MATERIALIZED (SELECT {kc}{i} AS step, count(*) AS ranked, count(o.rank) AS compared, "
                f"count(*) FILTER (WHERE abs(x.rank - o.rank) > {tol!r}) AS unconverged, sum(x.rank) AS rank_sum "
                f"FROM r{i} x LEFT JOIN r{i - 1} o USING ({using}id)"
                f"{' GROUP BY ' + ', '.join(keys) if keys else ''})"
            )
    return ",\n".join(parts)


def _fixed(edges: str, steps: int, select: str = "SELECT id, rank FROM r{last}", **kw) -> str:
    return f"WITH {edges},\n{rank_steps(steps, **kw)}\n{select.format(last=steps)}"


def _converged(edges: str, tol: float, steps: int = 50, cols: str = "id, rank, iterations") -> str:
    stack = " UNION ALL ".join(f"SELECT * FROM c{i}" for i in range(1, steps + 1))
    ranks = " UNION ALL ".join(f"SELECT {i} AS step, id, rank FROM r{i}" for i in range(1, steps + 1))
    return f"""WITH {edges},
{rank_steps(steps, tol=tol)},
trace AS MATERIALIZED ({stack}),
stop AS MATERIALIZED (SELECT coalesce(min(step) FILTER (WHERE unconverged = 0), {steps}) AS s,
                             min(step) FILTER (WHERE unconverged = 0) IS NOT NULL AS ok FROM trace),
allr AS ({ranks})
SELECT {cols.replace('iterations', 'stop.s::INTEGER AS iterations').replace('converged', 'stop.ok AS converged')}
FROM allr, stop WHERE allr.step = stop.s"""


def _trace(edges: str, tol: float, steps: int = 50) -> str:
    stack = " UNION ALL ".join(f"SELECT * FROM c{i}" for i in range(1, steps + 1))
    return f"""WITH {edges},
{rank_steps(steps, tol=tol)},
trace AS MATERIALIZED ({stack}),
stop AS (SELECT coalesce(min(step) FILTER (WHERE unconverged = 0), {steps}) AS s FROM trace)
SELECT step::INTEGER AS step, ranked::BIGINT AS ranked, compared::BIGINT AS compared,
       unconverged::BIGINT AS unconverged, rank_sum
FROM trace WHERE step <= (SELECT s FROM stop)"""


def _converged_keyed(edges: str, keys: tuple[str, ...], tol: float, steps: int = 50, **kw) -> str:
    """Per-graph stop: each key group ends at its own first step without movement."""
    kc = ", ".join(keys)
    stack = " UNION ALL ".join(f"SELECT * FROM c{i}" for i in range(1, steps + 1))
    ranks = " UNION ALL ".join(f"SELECT {i} AS step, {kc}, id, rank FROM r{i}" for i in range(1, steps + 1))
    on = " AND ".join(f"allr.{k} = stop.{k}" for k in keys)
    return f"""WITH {edges},
{rank_steps(steps, keys=keys, tol=tol, **kw)},
trace AS MATERIALIZED ({stack}),
stop AS MATERIALIZED (SELECT {kc}, coalesce(min(step) FILTER (WHERE unconverged = 0), {steps}) AS s FROM trace GROUP BY ALL),
allr AS ({ranks})
SELECT {", ".join(f"allr.{k}" for k in keys)}, id, rank, stop.s::INTEGER AS iterations
FROM allr JOIN stop ON {on} AND allr.step = stop.s"""


def _pruned_routes(edges_cte: str, rounds: int = 30, keys: tuple[str, ...] = ()) -> str:
    """CTEs ``p0 .. p<rounds>`` of route counts, each round keeping routes whose dst is a src."""
    kc = "".join(f"{k}, " for k in keys)
    on = "".join(f"q.{k} = p.{k} AND " for k in keys)
    parts = [f"p0 AS MATERIALIZED (SELECT {kc}src, dst, count(*) AS edges FROM {edges_cte} GROUP BY {kc}src, dst)"]
    for i in range(1, rounds + 1):
        parts.append(
            f"p{i} AS MATERIALIZED (SELECT * FROM p{i - 1} p WHERE EXISTS "
            f"(SELECT 1 FROM p{i - 1} q WHERE {on}q.src = p.dst))"
        )
    return ",\n".join(parts)


# ------------------------------------------------------------ flight graph jobs

FLIGHT_EDGES = f"WITH {FLIGHT_EDGE_ROWS} SELECT flight_id, src, dst, fl_date, carrier FROM e"

SOURCE_VERTICES = f"WITH {FLIGHT_EDGE_ROWS} SELECT src AS id, count(*)::BIGINT AS out_edges FROM e GROUP BY src"

VERTEX_COUNT = f"""WITH {FLIGHT_EDGE_ROWS}
SELECT (SELECT count(DISTINCT src) FROM e)::BIGINT AS n_sources,
       (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e))::BIGINT AS n_vertices,
       (SELECT count(*) FROM e)::BIGINT AS n_edges,
       (SELECT count(*) FROM (SELECT dst FROM e EXCEPT SELECT src FROM e))::BIGINT AS n_dest_only"""

TRANSITION_TABLE = f"""WITH {FLIGHT_EDGE_ROWS}
SELECT src, dst, count(*)::BIGINT AS edges, (sum(count(*)) OVER (PARTITION BY src))::BIGINT AS out_degree,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS p
FROM e GROUP BY src, dst"""

INIT_UNIFORM = f"WITH {FLIGHT_EDGE_ROWS}, s AS (SELECT DISTINCT src AS id FROM e) " \
               "SELECT id, 1.0::DOUBLE / (SELECT count(*) FROM s) AS rank FROM s"

INIT_UNIT = f"WITH {FLIGHT_EDGE_ROWS} SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM e"

_SHARES = f"""{FLIGHT_EDGE_ROWS}, {PRIOR},
w AS (SELECT src, dst, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY src) AS p FROM e GROUP BY src, dst)"""

EDGE_CONTRIBUTIONS = f"WITH {_SHARES} SELECT src, dst, rank * p AS contribution FROM w JOIN prior ON src = id"

INBOUND_SUM = f"WITH {_SHARES} SELECT dst AS id, sum(rank * p) AS inbound FROM w JOIN prior ON src = id GROUP BY dst"

_ONE_STEP_FROM_PRIOR = f"""{_SHARES},
nn AS (SELECT count(DISTINCT src)::DOUBLE AS n FROM e),
step AS (SELECT dst AS id, 0.15::DOUBLE / (SELECT n FROM nn) + 0.85::DOUBLE * sum(rank * p) AS rank
         FROM w JOIN prior ON src = id GROUP BY dst)"""

TAXED_STEP = f"WITH {_ONE_STEP_FROM_PRIOR} SELECT id, rank FROM step"

RANK_DELTA = f"""WITH {_ONE_STEP_FROM_PRIOR}
SELECT id, prior.rank AS old_rank, step.rank AS new_rank, abs(step.rank - prior.rank) AS delta
FROM step JOIN prior USING (id)"""

UNCONVERGED_COUNT = f"""WITH {_ONE_STEP_FROM_PRIOR}
SELECT count(*)::BIGINT AS compared,
       (count(*) FILTER (WHERE abs(step.rank - prior.rank) > 0.001))::BIGINT AS unconverged
FROM step JOIN prior USING (id)"""

DEAD_END_AIRPORTS = f"""WITH {FLIGHT_EDGE_ROWS}
SELECT dst AS id, count(*)::BIGINT AS in_edges FROM e
WHERE dst NOT IN (SELECT src FROM e) GROUP BY dst"""

REMOVE_CLOSED_AIRPORTS = f"""WITH {FLIGHT_EDGE_ROWS},
closed AS (SELECT airport_id FROM airports WHERE status = 'closed')
SELECT src, dst, count(*)::BIGINT AS edges FROM e
WHERE src NOT IN (SELECT airport_id FROM closed) AND dst NOT IN (SELECT airport_id FROM closed)
GROUP BY src, dst"""

PARTITION_PLACEMENT = f"""WITH {FLIGHT_EDGE_ROWS}
SELECT src AS id, (src % 24)::INTEGER AS partition_id, src::VARCHAR || '#' || (src % 24)::VARCHAR AS label
FROM (SELECT DISTINCT src FROM e)"""

PARTITION_SUMMARY = f"""WITH {FLIGHT_EDGE_ROWS},
parts AS (SELECT range::INTEGER AS partition_id FROM range(24))
SELECT partition_id, count(e.src)::BIGINT AS edges, count(DISTINCT e.src)::BIGINT AS origins
FROM parts LEFT JOIN e ON (e.src % 24) = partition_id GROUP BY partition_id"""

DEGREE_DISTRIBUTION = f"""WITH {FLIGHT_EDGE_ROWS},
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
d AS (SELECT id, (SELECT count(*) FROM e WHERE e.src = v.id) AS od, (SELECT count(*) FROM e WHERE e.dst = v.id) AS idg FROM v),
x AS (SELECT od AS degree, 1 AS o, 0 AS i FROM d UNION ALL SELECT idg, 0, 1 FROM d)
SELECT degree::BIGINT AS degree, sum(o)::BIGINT AS out_vertices, sum(i)::BIGINT AS in_vertices FROM x GROUP BY degree"""

BUSIEST_ROUTES = f"""WITH {FLIGHT_EDGE_ROWS},
r AS (SELECT src, dst, count(*) AS flights FROM e GROUP BY src, dst)
SELECT (row_number() OVER (ORDER BY flights DESC, src, dst))::INTEGER AS position, src, dst,
       flights::BIGINT AS flights, flights::DOUBLE / (SELECT count(*) FROM e) AS share
FROM r ORDER BY flights DESC, src, dst LIMIT 50"""

HUB_CONCENTRATION = f"""WITH {FLIGHT_EDGE_ROWS},
o AS (SELECT src, count(*) AS c FROM e GROUP BY src),
t AS (SELECT * FROM o ORDER BY c DESC, src LIMIT 10)
SELECT (SELECT count(*) FROM e)::BIGINT AS edges,
       (SELECT src FROM t ORDER BY c DESC, src LIMIT 1) AS top_origin,
       (SELECT max(c) FROM t)::DOUBLE / (SELECT count(*) FROM e) AS top_share,
       (SELECT sum(c) FROM t)::DOUBLE / (SELECT count(*) FROM e) AS top10_share"""

PRUNE_DEAD_ENDS = f"WITH {FLIGHT_EDGE_ROWS},\n{_pruned_routes('e')}\nSELECT src, dst, edges::BIGINT AS edges FROM p30"

ADJACENCY_LISTS = f"""WITH {FLIGHT_EDGE_ROWS}
SELECT src, list_sort(list(dst)) AS dsts, count(*)::BIGINT AS out_degree FROM e GROUP BY src"""


def _prune_round_rows(rounds: int = 30) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {i} AS round, "
        f"(SELECT count(*) FROM (SELECT dst FROM p{i - 1} EXCEPT SELECT src FROM p{i - 1})) AS vertices_removed, "
        f"(SELECT coalesce(sum(edges), 0) FROM p{i - 1}) - (SELECT coalesce(sum(edges), 0) FROM p{i}) AS edges_removed, "
        f"(SELECT coalesce(sum(edges), 0) FROM p{i}) AS edges_left"
        for i in range(1, rounds + 1)
    )
    return f"""SELECT round::INTEGER AS round, vertices_removed::BIGINT AS vertices_removed,
       edges_removed::BIGINT AS edges_removed, edges_left::BIGINT AS edges_left
FROM ({rows}) t WHERE edges_removed > 0"""


PRUNE_ROUNDS = f"WITH {FLIGHT_EDGE_ROWS},\n{_pruned_routes('e')}\n{_prune_round_rows()}"

AIRPORT_RANKS_ONE_STEP = _fixed(FLIGHT_EDGE_ROWS, 1)
AIRPORT_RANKS_FIXED = _fixed(FLIGHT_EDGE_ROWS, 40)
AIRPORT_RANKS_UNIT = _fixed(FLIGHT_EDGE_ROWS, 10, init="unit", teleport="unit")
AIRPORT_RANKS_UNTAXED = _fixed(FLIGHT_EDGE_ROWS, 10, damping=1.0, jump=0.0)
AIRPORT_RANKS_MIXED = _fixed(FLIGHT_EDGE_ROWS, 10, teleport="unit")
AIRPORT_RANKS_WARM_START = _fixed(
    FLIGHT_EDGE_ROWS, 10, start="SELECT airport_id AS id, rank FROM prior_ranks"
)
AIRPORT_RANKS_ALL_SEEDS = _fixed(FLIGHT_EDGE_ROWS, 10, seeds="SELECT airport_id AS id FROM airports")
AIRPORT_RANKS_FLAGSHIP = _fixed(
    FLIGHT_EDGE_ROWS, 10,
    select="SELECT r{last}.id, r{last}.rank, a.code, a.name FROM r{last} LEFT JOIN airports a ON a.airport_id = r{last}.id",
)
AIRPORT_RANKS_PRUNED = f"""WITH {FLIGHT_EDGE_ROWS},
{_pruned_routes('e')},
pe AS MATERIALIZED (SELECT src, dst FROM (SELECT src, dst, unnest(range(edges::BIGINT)) FROM p30)),
{rank_steps(40).replace(' FROM e', ' FROM pe')}
SELECT id, rank FROM r40"""

_MONTHLY_EDGES = FLIGHT_EDGE_ROWS + """,
me AS MATERIALIZED (SELECT date_trunc('month', fl_date)::DATE AS month, src, dst FROM e)"""

AIRPORT_RANKS_BY_MONTH = f"""WITH {_MONTHLY_EDGES},
{rank_steps(10, keys=('month',)).replace(' FROM e', ' FROM me')}
SELECT month, id, rank FROM r10"""

AIRPORT_RANKS_BY_CARRIER = f"""WITH {FLIGHT_EDGE_ROWS},
ce AS MATERIALIZED (SELECT carrier, src, dst FROM e),
{rank_steps(10, keys=('carrier',)).replace(' FROM e', ' FROM ce')}
SELECT carrier, id, rank FROM r10"""

RANK_SHIFT_MONTH_OVER_MONTH = f"""WITH {_MONTHLY_EDGES},
{rank_steps(10, keys=('month',)).replace(' FROM e', ' FROM me')}
SELECT cur.month, cur.id, prev.rank AS prev_rank, cur.rank, cur.rank - prev.rank AS change
FROM r10 cur JOIN r10 prev ON prev.id = cur.id AND (prev.month + INTERVAL 1 MONTH)::DATE = cur.month"""

RANK_SHIFT_VS_PRIOR = _fixed(
    FLIGHT_EDGE_ROWS, 10,
    select="SELECT coalesce(p.airport_id, r.id) AS id, p.rank AS prior_rank, r.rank, r.rank - p.rank AS change "
           "FROM prior_ranks p FULL JOIN r{last} r ON p.airport_id = r.id",
)

_CODE_EDGES = LATEST_FLIGHTS + """,
e AS MATERIALIZED (
  SELECT upper(trim(origin)) AS src, upper(trim(dest)) AS dst FROM latest
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND upper(trim(origin)) <> '' AND upper(trim(dest)) <> '')"""

AIRPORT_CODE_RANKS = _fixed(_CODE_EDGES, 10)

AIRPORT_RANKS_CONVERGED = _converged(FLIGHT_EDGE_ROWS, 0.001, cols="id, rank, iterations, converged")
AIRPORT_RANKS_CONVERGED_TIGHT = _converged(FLIGHT_EDGE_ROWS, 1e-6, cols="id, rank, iterations, converged")
AIRPORT_RANKS_WITH_ITERATIONS = _converged(FLIGHT_EDGE_ROWS, 0.001)
AIRPORT_RANK_TRACE = _trace(FLIGHT_EDGE_ROWS, 0.001)

TOP_HUBS = _converged(FLIGHT_EDGE_ROWS, 0.001, cols="id, rank").replace(
    "SELECT id, rank\nFROM allr, stop WHERE allr.step = stop.s",
    "SELECT (row_number() OVER (ORDER BY rank DESC, id))::INTEGER AS position, id, a.code, a.name, rank\n"
    "FROM allr, stop LEFT JOIN airports a ON a.airport_id = allr.id WHERE allr.step = stop.s\n"
    "ORDER BY rank DESC, id LIMIT 20",
)

# --------------------------------------------------------------- feed checks

LATE_ROWS_BY_MONTH = """
SELECT date_trunc('month', fl_date)::DATE AS month, count(*)::BIGINT AS rows,
       (count(*) FILTER (WHERE ingested_at >= (date_trunc('month', fl_date) + INTERVAL 1 MONTH)::TIMESTAMPTZ))::BIGINT AS late_rows,
       coalesce(max(floor((epoch(ingested_at) - epoch((date_trunc('month', fl_date) + INTERVAL 1 MONTH)::TIMESTAMPTZ)) / 86400))
                FILTER (WHERE ingested_at >= (date_trunc('month', fl_date) + INTERVAL 1 MONTH)::TIMESTAMPTZ), 0)::INTEGER AS max_lag_days
FROM flights GROUP BY 1"""

FLIGHTS_UNKNOWN_AIRPORTS = """
SELECT DISTINCT flight_id, ingested_at, side, airport_id FROM (
  SELECT flight_id, ingested_at, 'origin' AS side, origin_airport_id AS airport_id FROM flights
  UNION ALL
  SELECT flight_id, ingested_at, 'dest', dest_airport_id FROM flights) s
WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports)"""

FLIGHTS_CODE_MISMATCH = f"""WITH {LATEST_FLIGHTS},
s AS (SELECT flight_id, 'origin' AS side, origin_airport_id AS airport_id, origin AS given_code FROM latest
      UNION ALL SELECT flight_id, 'dest', dest_airport_id, dest FROM latest)
SELECT flight_id, side, s.airport_id, given_code, a.code AS listed_code
FROM s JOIN airports a ON a.airport_id = s.airport_id
WHERE given_code IS NOT NULL AND upper(trim(given_code)) <> a.code"""

# ------------------------------------------------------------------ CSV exports

CSV_SCAN = "SELECT file, line_no, line FROM flight_lines WHERE line_no <> 0"

CSV_HEADER_FILTER = """
SELECT l.file, l.line_no, l.line FROM flight_lines l
LEFT JOIN (SELECT file, line AS header FROM flight_lines WHERE line_no = 0) h USING (file)
WHERE h.header IS NULL OR l.line <> h.header"""

CSV_EDGES_INT = f"WITH {_csv_int_edges(DECEMBER)} SELECT file, line_no, src, dst FROM e"
CSV_EDGES_STRING = f"WITH {_csv_text_edges(DECEMBER)} SELECT file, line_no, src, dst FROM e"

CSV_LINE_REJECTS = f"""WITH {_csv_lines()}
SELECT file, line_no, line, CASE WHEN nf < 5 THEN 'short' WHEN i3 IS NULL THEN 'bad_src' ELSE 'bad_dst' END AS reason
FROM classified WHERE nf < 5 OR i3 IS NULL OR i4 IS NULL"""

CSV_UNION_MONTHS = f"WITH {_csv_int_edges()} SELECT split_part(file, '/', 1) AS month, file, line_no, src, dst FROM e"

CSV_MONTH_DEAD_END_CHECK = f"""WITH {_csv_int_edges()},
m AS (SELECT split_part(file, '/', 1) AS month, src, dst FROM e)
SELECT month,
       (SELECT count(*) FROM (SELECT DISTINCT dst FROM m m2 WHERE m2.month = v.month
                              EXCEPT SELECT src FROM m m3 WHERE m3.month = v.month))::BIGINT AS dead_ends,
       count(*)::BIGINT AS vertices
FROM (SELECT month, src AS id FROM m UNION SELECT month, dst FROM m) v GROUP BY month"""

CSV_MONTH_RANKS_FIXED = _fixed(_csv_int_edges(DECEMBER), 10)
CSV_MONTH_RANKS_WITH_ITERATIONS = _converged(_csv_int_edges(DECEMBER), 0.001)
CSV_MONTH_RANKS_STRING_IDS = _converged(_csv_text_edges(DECEMBER), 0.001)
CSV_YEAR_RANKS_WITH_ITERATIONS = _converged(_csv_int_edges(), 0.001)
CSV_YEAR_RANKS_STRING_IDS = _fixed(_csv_text_edges(), 10)

# ------------------------------------------------------------------ route maps

ROUTE_ELEMENTS = """el AS MATERIALIZED (
  SELECT network, src, unnest(dsts) AS dst FROM route_lists),
re AS MATERIALIZED (SELECT network, src, dst FROM el WHERE dst IS NOT NULL)"""

ROUTE_MAP_EDGES = f"WITH {ROUTE_ELEMENTS} SELECT network, src, dst, count(*)::BIGINT AS edges FROM re GROUP BY ALL"

_ROUTE_DEAD_ENDS = f"""{ROUTE_ELEMENTS},
srcs AS (SELECT DISTINCT network, src FROM route_lists),
dead AS (
  SELECT network, src AS id, 'empty_list' AS kind FROM srcs
  WHERE NOT EXISTS (SELECT 1 FROM re WHERE re.network = srcs.network AND re.src = srcs.src)
  UNION ALL
  SELECT DISTINCT network, dst, 'no_row' FROM re
  WHERE NOT EXISTS (SELECT 1 FROM srcs WHERE srcs.network = re.network AND srcs.src = re.dst))"""

ROUTE_MAP_DEAD_ENDS = f"WITH {_ROUTE_DEAD_ENDS} SELECT network, id, kind FROM dead"

ROUTE_MAP_SUMMARY = f"""WITH {_ROUTE_DEAD_ENDS}
SELECT s.network,
       count(DISTINCT s.src)::BIGINT AS sources,
       (SELECT count(*) FROM (SELECT src FROM srcs x WHERE x.network = s.network
                              UNION SELECT dst FROM re y WHERE y.network = s.network))::BIGINT AS vertices,
       (SELECT count(*) FROM re y WHERE y.network = s.network)::BIGINT AS edges,
       (SELECT count(*) FROM re y WHERE y.network = s.network AND y.src = y.dst)::BIGINT AS self_loops,
       (SELECT count(*) FROM dead d WHERE d.network = s.network)::BIGINT AS dead_ends
FROM srcs s GROUP BY s.network"""

ROUTE_MAP_RANKS = f"""WITH {ROUTE_ELEMENTS},
{rank_steps(10, keys=('network',), seeds='SELECT DISTINCT network, src AS id FROM route_lists').replace(' FROM e', ' FROM re')}
SELECT network, id, rank FROM r10"""

ROUTE_MAP_PRUNED_RANKS = f"""WITH {ROUTE_ELEMENTS},
{_pruned_routes('re', keys=('network',))},
pe AS MATERIALIZED (SELECT network, src, dst FROM (SELECT network, src, dst, unnest(range(edges::BIGINT)) FROM p30)),
{rank_steps(40, keys=('network',)).replace(' FROM e', ' FROM pe')}
SELECT network, id, rank FROM r40"""

DROP_EMPTY_LISTS = "SELECT network, src, dsts FROM route_lists WHERE len(dsts) > 0"

ROUTE_MAP_MERGE_ROWS = """
SELECT network, src, list_sort(list_filter(flatten(list(dsts)), lambda x: x IS NOT NULL)) AS dsts
FROM route_lists GROUP BY network, src"""

ROUTE_MAP_PRUNE = f"""WITH {ROUTE_ELEMENTS},
{_pruned_routes('re', keys=('network',))},
pe AS MATERIALIZED (SELECT network, src, dst FROM (SELECT network, src, dst, unnest(range(edges::BIGINT)) FROM p30))
SELECT network, src, list_sort(list(dst)) AS dsts FROM pe GROUP BY network, src"""

ROUTE_MAP_RANKS_CONVERGED = _converged_keyed(
    ROUTE_ELEMENTS.replace("re AS MATERIALIZED", "e AS MATERIALIZED"), ("network",), 0.001,
    seeds="SELECT DISTINCT network, src AS id FROM route_lists",
)

# ----------------------------------------------------------------- other graphs

TRADE_EDGES = """e AS MATERIALIZED (
  SELECT s_nationkey AS src, c_nationkey AS dst FROM lineitem
  JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
  JOIN supplier ON l_suppkey = s_suppkey
  WHERE s_nationkey IS NOT NULL AND c_nationkey IS NOT NULL)"""

TRADE_NATION_RANKS = _fixed(
    TRADE_EDGES, 10,
    select="SELECT r{last}.id::INTEGER AS id, r{last}.rank, n.n_name AS name FROM r{last} "
           "LEFT JOIN nation n ON n.n_nationkey = r{last}.id",
)

BASKET_EDGES = """e AS MATERIALIZED (
  SELECT src, dst FROM (
    SELECT l_partkey AS src,
           lead(l_partkey) OVER (PARTITION BY l_orderkey ORDER BY l_linenumber NULLS LAST, l_partkey) AS dst
    FROM lineitem WHERE l_partkey IS NOT NULL) t
  WHERE dst IS NOT NULL)"""

BASKET_PART_RANKS_CONVERGED = _converged(BASKET_EDGES, 1e-6)

CLICK_EDGES = """e AS MATERIALIZED (
  SELECT src, dst FROM (
    SELECT event_type AS src,
           lead(event_type) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS dst
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL) t
  WHERE dst IS NOT NULL)"""

EVENT_TRANSITION_RANKS = _fixed(CLICK_EDGES, 10)


def statements() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result SQL states exactly."""
    return {
        "flight_edges": FLIGHT_EDGES,
        "source_vertices": SOURCE_VERTICES,
        "vertex_count": VERTEX_COUNT,
        "transition_table": TRANSITION_TABLE,
        "init_uniform": INIT_UNIFORM,
        "init_unit": INIT_UNIT,
        "edge_contributions": EDGE_CONTRIBUTIONS,
        "inbound_sum": INBOUND_SUM,
        "taxed_step": TAXED_STEP,
        "rank_delta": RANK_DELTA,
        "unconverged_count": UNCONVERGED_COUNT,
        "dead_end_airports": DEAD_END_AIRPORTS,
        "remove_closed_airports": REMOVE_CLOSED_AIRPORTS,
        "partition_placement": PARTITION_PLACEMENT,
        "partition_summary": PARTITION_SUMMARY,
        "degree_distribution": DEGREE_DISTRIBUTION,
        "busiest_routes": BUSIEST_ROUTES,
        "hub_concentration": HUB_CONCENTRATION,
        "prune_dead_ends": PRUNE_DEAD_ENDS,
        "prune_rounds": PRUNE_ROUNDS,
        "adjacency_lists": ADJACENCY_LISTS,
        "airport_ranks_one_step": AIRPORT_RANKS_ONE_STEP,
        "airport_ranks_fixed": AIRPORT_RANKS_FIXED,
        "airport_ranks_unit": AIRPORT_RANKS_UNIT,
        "airport_ranks_untaxed": AIRPORT_RANKS_UNTAXED,
        "airport_ranks_mixed": AIRPORT_RANKS_MIXED,
        "airport_ranks_warm_start": AIRPORT_RANKS_WARM_START,
        "airport_ranks_all_seeds": AIRPORT_RANKS_ALL_SEEDS,
        "airport_ranks_flagship": AIRPORT_RANKS_FLAGSHIP,
        "airport_ranks_pruned": AIRPORT_RANKS_PRUNED,
        "airport_ranks_by_month": AIRPORT_RANKS_BY_MONTH,
        "airport_ranks_by_carrier": AIRPORT_RANKS_BY_CARRIER,
        "airport_ranks_resume": AIRPORT_RANKS_FIXED,
        "rank_shift_month_over_month": RANK_SHIFT_MONTH_OVER_MONTH,
        "rank_shift_vs_prior": RANK_SHIFT_VS_PRIOR,
        "airport_code_ranks": AIRPORT_CODE_RANKS,
        "airport_ranks_converged": AIRPORT_RANKS_CONVERGED,
        "airport_ranks_converged_tight": AIRPORT_RANKS_CONVERGED_TIGHT,
        "airport_ranks_partitioned": AIRPORT_RANKS_WITH_ITERATIONS,
        "airport_ranks_broadcast": AIRPORT_RANKS_WITH_ITERATIONS,
        "airport_ranks_from_transitions": AIRPORT_RANKS_WITH_ITERATIONS,
        "airport_rank_trace": AIRPORT_RANK_TRACE,
        "top_hubs": TOP_HUBS,
        "late_rows_by_month": LATE_ROWS_BY_MONTH,
        "flights_unknown_airports": FLIGHTS_UNKNOWN_AIRPORTS,
        "flights_code_mismatch": FLIGHTS_CODE_MISMATCH,
        "csv_scan": CSV_SCAN,
        "csv_header_filter": CSV_HEADER_FILTER,
        "csv_edges_int": CSV_EDGES_INT,
        "csv_edges_string": CSV_EDGES_STRING,
        "csv_line_rejects": CSV_LINE_REJECTS,
        "csv_union_months": CSV_UNION_MONTHS,
        "csv_month_dead_end_check": CSV_MONTH_DEAD_END_CHECK,
        "csv_month_ranks_fixed": CSV_MONTH_RANKS_FIXED,
        "csv_month_ranks_converged": CSV_MONTH_RANKS_WITH_ITERATIONS,
        "csv_month_ranks_partitioned": CSV_MONTH_RANKS_WITH_ITERATIONS,
        "csv_month_ranks_degree_table": CSV_MONTH_RANKS_WITH_ITERATIONS,
        "csv_month_ranks_string_ids": CSV_MONTH_RANKS_STRING_IDS,
        "csv_year_ranks_broadcast": CSV_YEAR_RANKS_WITH_ITERATIONS,
        "csv_year_ranks_string_ids": CSV_YEAR_RANKS_STRING_IDS,
        "route_map_edges": ROUTE_MAP_EDGES,
        "route_map_dead_ends": ROUTE_MAP_DEAD_ENDS,
        "route_map_summary": ROUTE_MAP_SUMMARY,
        "route_map_ranks": ROUTE_MAP_RANKS,
        "route_map_pruned_ranks": ROUTE_MAP_PRUNED_RANKS,
        "drop_empty_lists": DROP_EMPTY_LISTS,
        "route_map_merge_rows": ROUTE_MAP_MERGE_ROWS,
        "route_map_prune": ROUTE_MAP_PRUNE,
        "route_map_ranks_converged": ROUTE_MAP_RANKS_CONVERGED,
        "trade_nation_ranks": TRADE_NATION_RANKS,
        "basket_part_ranks_converged": BASKET_PART_RANKS_CONVERGED,
        "event_transition_ranks": EVENT_TRANSITION_RANKS,
    }
