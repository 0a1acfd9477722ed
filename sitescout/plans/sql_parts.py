"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The reference SQL restates what each job computes in plain SQL over the landed
tables (registered as views under their names), so tests can compare the
Spark jobs with an independent formulation. The fragments below are the
common steps: text rules, the conformed tables and the entity build.
"""

from __future__ import annotations

from .. import presets as P

# White space as str.isspace() sees it: Unicode White_Space plus U+001C..U+001F.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]"
STREET_TOKENS = ("ST", "STREET", "AVE", "AVENUE", "RD", "ROAD", "BLVD", "BOULEVARD",
                 "DR", "DRIVE", "LN", "LANE", "CT", "COURT", "PL", "PLACE")


def q(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def match_key(x: str) -> str:
    """Upper-case, keep word characters and white space, collapse, drop street tokens."""
    kept = rf"regexp_replace(upper({x}), '[^\pL\pN_\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]', '', 'g')"
    tokens = f"regexp_split_to_array({strip(kept)}, '{_WS}+')"
    drop = ", ".join(q(t) for t in STREET_TOKENS)
    return (f"coalesce(array_to_string(list_filter({tokens}, lambda w: w <> '' AND NOT list_contains([{drop}], w)), ' '), '')")


def lcs(a: str, b: str) -> str:
    """Longest common subsequence length, bit-parallel over the shorter text (<= 62 characters)."""
    s = f"(CASE WHEN length({a}) <= length({b}) THEN {a} ELSE {b} END)"
    t = f"(CASE WHEN length({a}) <= length({b}) THEN {b} ELSE {a} END)"
    full = f"((1::BIGINT << length({s})) - 1)"
    mask = (f"list_sum(list_transform(range(length({s})), lambda i: CASE WHEN {s}[i + 1] = ch "
            f"THEN (1::BIGINT << i) ELSE 0::BIGINT END))")
    fold = (f"list_reduce(list_transform(string_split({t}, ''), lambda ch: {mask}), "
            f"lambda v, m: ((v + (v & m)) | (v & ~m)) & {full}, {full})")
    return f"(CASE WHEN least(length({a}), length({b})) = 0 THEN 0 ELSE length({s}) - bit_count({fold}) END)"


def similarity(a: str, b: str) -> str:
    return f"(CASE WHEN length({a}) + length({b}) = 0 THEN 100.0 ELSE 200.0 * {lcs(a, b)} / (length({a}) + length({b})) END)"


def similar_at_least(a: str, b: str, t: float) -> str:
    return f"(200.0 * {lcs(a, b)} >= {float(t)} * (length({a}) + length({b})))"


def haversine_m(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"sin(radians({lat2} - {lat1}) / 2) ^ 2 + cos(radians({lat1})) * cos(radians({lat2})) "
         f"* sin(radians({lon2} - {lon1}) / 2) ^ 2")
    return f"(2 * 6371000.0 * asin(sqrt(least({a}, 1.0))))"


def base_miles(lat: str, lon: str, base=P.BASE_POINT) -> str:
    blat, blon = base
    c = (f"sin(radians({blat})) * sin(radians({lat})) + cos(radians({blat})) * cos(radians({lat})) "
         f"* cos(radians({lon} - ({blon})))")
    return f"(CASE WHEN {lat} IS NOT NULL AND {lon} IS NOT NULL THEN 69 * degrees(acos(greatest(-1.0, least(1.0, {c})))) END)"


def _bucket(x: str) -> str:
    whens = " ".join(f"WHEN {x} >= {b} THEN {q(l)}" for b, l in P.CAPACITY_BUCKETS)
    return f"CASE {whens} ELSE {q(P.SMALLEST_BUCKET)} END"


def sector_case(code: str, title: str) -> tuple[str, str, str]:
    """(sector, confidence, note) expressions of the sector cascade."""
    c = f"coalesce({code}, '')"
    t = f"lower(coalesce({title}, ''))"
    branches = []
    for r in P.SECTOR_RULES:
        for ex in r.exact:
            note = P.DATA_CENTER_NOTE if ex == "518210" else "Exact NAICS match"
            branches.append((f"{c} = {q(ex)}", r.sector, 100, q(note)))
        if r.prefixes:
            cond = " OR ".join(f"starts_with({c}, {q(p)})" for p in r.prefixes)
            branches.append((f"({cond})", r.sector, 100, q(r.code_note)))
        if r.keywords:
            cond = " OR ".join(f"contains({t}, {q(k)})" for k in r.keywords)
            branches.append((f"({cond})", r.sector, 70, f"'Title keyword: ' || left({t}, 50)"))
    fb_sector, fb_prefixes, fb_conf, fb_note = P.SECTOR_FALLBACK
    cond = " OR ".join(f"starts_with({c}, {q(p)})" for p in fb_prefixes)
    branches.append((f"({cond})", fb_sector, fb_conf, q(fb_note)))
    sec = "CASE " + " ".join(f"WHEN {b[0]} THEN {q(b[1])}" for b in branches) + f" ELSE {q(P.SECTOR_UNKNOWN[0])} END"
    conf = "CASE " + " ".join(f"WHEN {b[0]} THEN {b[2]}" for b in branches) + f" ELSE {P.SECTOR_UNKNOWN[1]} END"
    note = "CASE " + " ".join(f"WHEN {b[0]} THEN {b[3]}" for b in branches) + f" ELSE {q(P.SECTOR_UNKNOWN[2])} END"
    return sec, conf, note


_counties = ", ".join(q(c) for c in P.SERVICE_COUNTIES)
_diesel = ", ".join(q(c) for c in P.DIESEL_CODES)

# Conformed tank rows of the service area (with the second address line for geocoding).
TANKS_CTE = f"""
tank_clean AS (
  SELECT tank_row,
    {strip('pf_site_id')} AS site_id,
    {strip("CASE WHEN pf_name IS NULL OR pf_name = '' THEN mailing_name ELSE pf_name END")} AS facility_name,
    {strip('locad_pf_address_1')} AS address, {strip('locad_pf_address_2')} AS address_2,
    {strip('locad_locad_pf_city')} AS city, {strip('locad_pf_state')} AS state,
    {strip('locad_pf_zip_code')} AS zip, {strip('pf_county_name')} AS county,
    {strip('substance_code')} AS product_code,
    TRY_CAST(NULLIF(regexp_extract(replace(capacity, ',', ''), '(\\d+\\.?\\d*)', 1), '') AS DOUBLE) AS capacity_gal,
    {strip('status_code')} AS status_code
  FROM tanks),
tank_rows AS (
  SELECT tank_row,
    CASE WHEN site_id IS NULL OR site_id = ''
         THEN coalesce(NULLIF(facility_name, ''), 'UNKNOWN') || '_' || coalesce(NULLIF(address, ''), 'UNKNOWN')
         ELSE site_id END AS facility_id,
    facility_name, address, city, state, zip, county, product_code, capacity_gal, status_code,
    coalesce(upper(product_code) IN ({_diesel}), false) AS is_diesel_like,
    coalesce(upper(status_code) = {q(P.ACTIVE_STATUS)}, false) AS is_active_like,
    {_bucket('capacity_gal')} AS capacity_bucket,
    address_2
  FROM tank_clean
  WHERE county IS NULL OR county = '' OR county IN ({_counties})),
geocoded AS (
  SELECT t.*, ap.latitude, ap.longitude, md5(t.geocode_address) AS address_hash,
    CASE WHEN ap.address IS NULL THEN 'no_results' WHEN ap.location_type = 'ROOFTOP' THEN 'high'
         WHEN ap.location_type IN ('RANGE_INTERPOLATED', 'GEOMETRIC_CENTER') THEN 'medium' ELSE 'low' END AS geocode_status
  FROM (SELECT *, concat_ws(', ', NULLIF(address, ''), NULLIF(address_2, ''), NULLIF(city, ''), NULLIF(state, ''),
               NULLIF(zip, ''), 'USA') AS geocode_address FROM tank_rows) t
  LEFT JOIN address_points ap ON ap.address = t.geocode_address)"""

TANK_COLUMNS_SQL = ("tank_row, facility_id, facility_name, address, city, state, zip, county, product_code, "
                    "capacity_gal, status_code, is_diesel_like, is_active_like, capacity_bucket")

_sec, _conf, _note = sector_case("naics_code", "naics_title")

# Typed directory listings with sector.
DIRECTORY_CTE = f"""
dir_clean AS (
  SELECT listing_id, {strip('company_name')} AS business_name, {strip('street_address')} AS address,
    {strip('city')} AS city, {strip('state')} AS state, {strip('zip_code')} AS zip, {strip('county')} AS county,
    CASE WHEN regexp_replace(naics, '[^0-9]', '', 'g') <> '' THEN lpad(regexp_replace(naics, '[^0-9]', '', 'g'), 6, '0') END AS naics_code,
    {strip('naics_description')} AS naics_title,
    TRY_CAST({strip('lat')} AS DOUBLE) AS latitude, TRY_CAST({strip('lon')} AS DOUBLE) AS longitude
  FROM business_listings),
directory AS (
  SELECT listing_id, business_name, address, city, state, zip, county, naics_code, naics_title,
    {_sec} AS sector_primary, ({_conf})::INTEGER AS sector_confidence, {_note} AS subsector_notes,
    latitude, longitude, 'naics_local' AS source
  FROM dir_clean)"""

_addr = strip("regexp_replace(" + strip("organizationaddress") + ", '^Address:" + _WS + "*', '')")

# Typed places with parsed address parts and name key.
PLACES_CTE = f"""
place_addr AS (
  SELECT *, {_addr} AS a FROM places),
place_split AS (
  SELECT *, string_split(a, ',') AS parts, {strip("string_split(a, ',')[-1]")} AS tail FROM place_addr),
place_parts AS (
  SELECT *, array_to_string(parts[1:len(parts) - 2], ',') AS street, parts[-2] AS town,
    coalesce(len(parts) > 2 AND town != '' AND street != '' AND NOT contains(street, chr(10))
      AND regexp_full_match(tail, '[A-Z]{{2}}(\\s+[0-9]{{5}}(-[0-9]{{4}})?)?'), false) AS placed
  FROM place_split),
place_rows AS (
  SELECT source_file, line_no, {strip('organizationname')} AS place_name,
    CASE WHEN placed THEN {strip('street')} ELSE a END AS address,
    coalesce(CASE WHEN placed THEN {strip('town')} END, {strip('city')}) AS city,
    coalesce(CASE WHEN placed THEN tail[1:2] END, {strip('state')}) AS state,
    coalesce(CASE WHEN placed AND len(tail) > 2 THEN {strip('tail[3:]')} END, {strip('zip')}) AS zip,
    TRY_CAST({strip('organizationlatitude')} AS DOUBLE) AS latitude,
    TRY_CAST({strip('organizationlongitude')} AS DOUBLE) AS longitude,
    {strip('organizationcategory')} AS categories,
    {match_key(strip('organizationname'))} AS name_key
  FROM place_parts)"""

# The entity build: geocoded tanks, best sector listing, nearest same-key place.
UNIVERSE_CTE = f"""{TANKS_CTE},{DIRECTORY_CTE},{PLACES_CTE},
ent AS (
  SELECT *, {match_key('facility_name')} AS e_key FROM geocoded),
sector_pairs AS (
  SELECT e.tank_row, d.listing_id, d.sector_primary, d.sector_confidence, d.naics_code
  FROM ent e JOIN (SELECT *, {match_key('business_name')} AS l_key FROM directory) d
    ON e.latitude IS NOT NULL AND e.longitude IS NOT NULL AND d.latitude IS NOT NULL AND d.longitude IS NOT NULL
   AND abs(e.latitude - d.latitude) < 0.01
   AND {haversine_m('e.latitude', 'e.longitude', 'd.latitude', 'd.longitude')} <= 150.0
   AND e.e_key <> '' AND d.l_key <> '' AND d.sector_confidence > 0
   AND {similar_at_least('e.e_key', 'd.l_key', 88)}),
sector_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tank_row ORDER BY sector_confidence DESC, listing_id) AS rn
                 FROM sector_pairs) WHERE rn = 1),
place_cand AS (
  SELECT e.tank_row, p.source_file, p.line_no, p.categories, p.latitude AS p_lat, p.longitude AS p_lon,
    CASE WHEN e.latitude IS NOT NULL AND e.longitude IS NOT NULL AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
         THEN {haversine_m('e.latitude', 'e.longitude', 'p.latitude', 'p.longitude')} END AS dist
  FROM ent e JOIN place_rows p ON e.e_key <> '' AND p.name_key = e.e_key),
place_kept AS (SELECT * FROM place_cand WHERE dist IS NULL OR dist <= 200.0),
place_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tank_row ORDER BY
      dist IS NULL, dist, CASE WHEN dist IS NOT NULL THEN source_file END, CASE WHEN dist IS NOT NULL THEN line_no END,
      source_file DESC, line_no DESC) AS rn
    FROM place_kept) WHERE rn = 1),
universe AS (
  SELECT e.tank_row, e.facility_id, e.facility_name, e.address, e.city, e.state, e.zip, e.county, e.product_code,
    e.capacity_gal, e.status_code, e.is_diesel_like, e.is_active_like, e.capacity_bucket,
    coalesce(e.latitude, pb.p_lat) AS latitude, coalesce(e.longitude, pb.p_lon) AS longitude,
    NULL::DOUBLE AS distance_mi, sb.sector_primary, coalesce(sb.sector_confidence, 0)::INTEGER AS sector_confidence,
    sb.naics_code, pb.categories AS maps_category, pb.source_file AS maps_source_file, 'pa_tanks' AS source,
    sb.listing_id, e.latitude AS geo_lat, e.longitude AS geo_lon
  FROM ent e LEFT JOIN sector_best sb USING (tank_row) LEFT JOIN place_best pb USING (tank_row))"""


def _score_parts(with_distance: bool) -> tuple[str, str, str]:
    """(points sum, codes, reason text) of the rules that can fire on built entities."""
    cap_default = {"CAP_20K": "20,000+", "CAP_10K": "10,000-20,000", "CAP_5K": "5,000-10,000",
                   "CAP_1K": "1,000-5,000"}
    cap_v = ("CASE WHEN coalesce(capacity_gal, 0) <> 0 THEN format('{:,}', trunc(capacity_gal)::BIGINT) || ' gal' "
             "ELSE {d} END")
    rules = [("is_diesel_like", "D_TANK", 40, q("Diesel tanks present"))]
    for (bound, label), code, pts in zip(P.CAPACITY_BUCKETS, ("CAP_20K", "CAP_10K", "CAP_5K", "CAP_1K"),
                                         (25, 20, 15, 8)):
        rules.append((f"capacity_bucket = {q(label)}", code, pts,
                      "'Diesel tanks ' || " + cap_v.replace("{d}", q(cap_default[code])) + " || ' gal'"))
    rules.append(("is_active_like", "ACTIVE", 15, q("Active facility")))
    if with_distance:
        dist_v = ("CASE WHEN coalesce(distance_mi, 0) <> 0 THEN printf('%.1f', round_even(distance_mi, 1)) || ' miles' "
                  "ELSE {d} END")
        rules.append(("coalesce(distance_mi <= 25, false)", "NEAR", 10,
                      dist_v.replace("{d}", q("Within 25")) + " || ' miles from base'"))
        rules.append(("coalesce(distance_mi > 25 AND distance_mi <= 40, false)", "NEAR40", 5,
                      dist_v.replace("{d}", q("25-40")) + " || ' miles from base'"))
    sectors = [("Fleet and Transportation", "SECTOR_FLEET", 20), ("Construction", "SECTOR_CONSTR", 15),
               ("Healthcare", "SECTOR_HEALTH", 15), ("Education", "SECTOR_EDU", 10),
               ("Utilities and Data Centers", "SECTOR_UTIL_DC", 15), ("Industrial and Manufacturing", "SECTOR_MFG", 10),
               ("Public and Government", "SECTOR_PUBLIC", 5), ("Retail and Commercial Fueling", "SECTOR_RETAIL", 5)]
    for name, code, pts in sectors:
        rules.append((f"coalesce(sector_primary = {q(name)}, false)", code, pts, q(code)))
    total = " + ".join(f"(CASE WHEN {c} THEN {p} ELSE 0 END)" for c, _, p, _ in rules)
    codes = "concat_ws(',', " + ", ".join(f"CASE WHEN {c} THEN {q(k)} END" for c, k, _, _ in rules) + ")"
    text = "concat_ws('; ', " + ", ".join(f"CASE WHEN {c} THEN {t} END" for c, _, _, t in rules) + ")"
    return total, codes, text


def scored_cte(with_distance: bool = False) -> str:
    """``scored``: the built entities with score, tier, reason codes and text."""
    total, codes, text = _score_parts(with_distance)
    dist = f"{base_miles('latitude', 'longitude')}" if with_distance else "distance_mi"
    tiers = " ".join(f"WHEN least(100, {total}) >= {b} THEN {q(n)}" for b, n in P.TIERS)
    return f"""{UNIVERSE_CTE},
built AS (SELECT * EXCLUDE (distance_mi), {dist} AS distance_mi FROM universe),
scored AS (
  SELECT *, least(100, {total})::INTEGER AS score, CASE {tiers} ELSE {q(P.LOWEST_TIER)} END AS tier,
    {codes} AS reason_codes, {text} AS reason_text
  FROM built)"""


SCORED_CTE = scored_cte(False)

# Signals of the built entities: per facility the lowest tank row speaks.
SIGNALS_CTE = f"""{SCORED_CTE},
first_tank AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY tank_row) AS rn
                              FROM universe) WHERE rn = 1),
tank_sig AS (
  SELECT facility_id AS entity_id, 'diesel_like' AS signal_type, CASE WHEN is_diesel_like THEN 'true' ELSE 'false' END AS signal_value, 'pa_tanks' AS source FROM first_tank
  UNION ALL SELECT facility_id, 'active_like', CASE WHEN is_active_like THEN 'true' ELSE 'false' END, 'pa_tanks' FROM first_tank
  UNION ALL SELECT facility_id, 'capacity_bucket', capacity_bucket, 'pa_tanks' FROM first_tank WHERE capacity_bucket IS NOT NULL),
match_sig AS (
  SELECT facility_id AS entity_id, 'sector' AS signal_type, sector_primary AS signal_value, 'naics_local' AS source
  FROM first_tank WHERE sector_primary IS NOT NULL
  UNION ALL SELECT facility_id, 'places', coalesce(maps_category, ''), 'maps_extractor' FROM first_tank
  WHERE maps_source_file IS NOT NULL),
sector_sig AS (SELECT entity_id AS facility_id, signal_value AS sector FROM match_sig WHERE signal_type = 'sector'),
leads AS (
  SELECT s.*, coalesce(g.sector, 'Unknown') AS sector FROM scored s LEFT JOIN sector_sig g USING (facility_id)
  WHERE s.tier IN ('Tier A', 'Tier B')),
ledger AS (
  SELECT facility_id AS entity_id, CASE WHEN ok THEN crm_id ELSE '' END AS crm_id, 'Account' AS crm_type,
    received_at AS synced_at, CASE WHEN ok THEN 'success' ELSE 'error' END AS sync_status
  FROM (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY received_at DESC, receipt_id DESC) AS rn
        FROM sync_receipts WHERE ok IS NOT NULL) WHERE rn = 1),
synced AS (SELECT entity_id AS facility_id FROM ledger WHERE sync_status = 'success')"""


def feed_date(x: str) -> str:
    t = strip(x)
    return (f"(CASE WHEN regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_STRPTIME({t}, '%Y-%m-%d')::DATE "
            f"WHEN regexp_matches({t}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') THEN TRY_STRPTIME({t}, '%m/%d/%Y')::DATE END)")


def _permit_class(x: str) -> str:
    d = f"lower(coalesce({x}, ''))"
    whens = " ".join("WHEN " + " OR ".join(f"contains({d}, {q(p)})" for p in phrases) + f" THEN {q(name)}"
                     for name, phrases in P.PERMIT_CLASSES)
    return f"(CASE {whens} END)"


def _relevance(title: str, desc: str) -> str:
    t = f"lower(coalesce({title}, '') || ' ' || coalesce({desc}, ''))"
    hits = " + ".join(f"(CASE WHEN contains({t}, {q(k)}) THEN 1 ELSE 0 END)" for k in P.BID_KEYWORDS)
    return f"(({hits}) / {float(len(P.BID_KEYWORDS))})"


def _cutoff(as_of) -> str:
    import datetime as _dt

    return q((as_of - _dt.timedelta(days=365)).date().isoformat())


# Feed columns in table order, without the id and the landing time: rows of one id
# landing at the same instant are ordered by them, as the Spark jobs do.
PERMIT_COLUMNS = ("applicant", "address", "city", "zip", "county", "permit_type", "description", "issue_date",
                  "contractor")
BID_COLUMNS = ("title", "description", "buyer", "url", "due_date", "county")


def _tiebreak(cols) -> str:
    return ", ".join(f"{c} NULLS FIRST" for c in cols)


def opportunities_cte(as_of) -> str:
    """``permits_once`` (first landed row per permit, parsed and classified) and ``bids_once``."""
    return f"""
permits_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY permit_id ORDER BY landed_at,
                  {_tiebreak(PERMIT_COLUMNS)}) AS rn
                  FROM permits WHERE permit_id IS NOT NULL) WHERE rn = 1),
permits_once AS (
  SELECT * EXCLUDE (issue_date), {feed_date('issue_date')} AS issue_date, {_permit_class('description')} AS class,
    'Permit Opportunity: ' || coalesce(permit_type, '') || ' - ' || coalesce(applicant, '') AS task_subject
  FROM permits_first),
recent_permits AS (SELECT *, issue_date + 7 AS suggested_task_due FROM permits_once
                   WHERE issue_date >= DATE {_cutoff(as_of)}),
bids_first AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY bid_id ORDER BY landed_at,
               {_tiebreak(BID_COLUMNS)}) AS rn
               FROM bids WHERE bid_id IS NOT NULL) WHERE rn = 1),
bids_once AS (
  SELECT bid_id, title, buyer, url, county, {feed_date('due_date')} AS due_date,
    {_relevance('title', 'description')} AS relevance_score, {feed_date('due_date')} AS suggested_task_due,
    'Bid Opportunity: ' || left(coalesce(title, ''), 50) AS task_subject, landed_at
  FROM bids_first)"""


def _lenient_int(x: str) -> str:
    d = f"TRY_CAST(trim({x}) AS DOUBLE)"
    return f"(CASE WHEN isfinite({d}) AND abs({d}) < 2147483648.0 THEN trunc({d})::INTEGER END)"


# Typed carriers and diesel generators.
CARRIERS_CTE = f"""
carriers_typed AS (
  SELECT dot_number, legal_name, dba_name, phone, address, city, state, zip,
    {_lenient_int('power_units')} AS power_units, {_lenient_int('drivers')} AS drivers,
    operating_status AS status, coalesce(upper(hazmat) IN ('Y', 'YES', 'TRUE', '1'), false) AS hazmat_flag,
    'fmcsa' AS source
  FROM carriers)"""
_fuel = " OR ".join(f"contains(upper(fuel_type), {q(m)})" for m in P.DIESEL_FUEL_MARKERS)
GENERATORS_CTE = f"""
generators_typed AS (
  SELECT generator_key, plant_name, address, city, state, zip, fuel_type,
    TRY_CAST(trim(nameplate_mw) AS DOUBLE) AS nameplate_mw, true AS generator_flag, 'eia' AS source
  FROM generators WHERE coalesce({_fuel}, false))"""


def tag(k: str) -> str:
    return f"list_extract(list_transform(list_filter(tags, lambda t: t.key = {q(k)}), lambda t: t.value), 1)"


def tag_is(k: str, v: str) -> str:
    return f"coalesce({tag(k)} = {q(v)}, false)"


MAP_CTE = f"""
map_pts AS (
  SELECT *, CASE WHEN center IS NOT NULL AND center.lat IS NOT NULL AND center.lon IS NOT NULL THEN center.lat ELSE lat END AS p_lat,
    CASE WHEN center IS NOT NULL AND center.lat IS NOT NULL AND center.lon IS NOT NULL THEN center.lon ELSE lon END AS p_lon
  FROM map_elements),
map_features AS (
  SELECT osm_id, osm_type, coalesce({tag('name')}, {tag('operator')}, 'Unknown') AS name,
    CASE WHEN {tag('addr:full')} IS NOT NULL AND {tag('addr:full')} <> '' THEN {tag('addr:full')}
         ELSE coalesce({tag('addr:street')}, '') || ', ' || coalesce({tag('addr:city')}, '') END AS address,
    p_lat AS lat, p_lon AS lon,
    {tag_is('amenity', 'bus_station')} OR {tag_is('public_transport', 'stop_position')} AS depot_flag,
    {tag_is('railway', 'yard')} OR {tag_is('landuse', 'industrial')} AS yard_flag,
    {tag_is('aeroway', 'apron')} OR {tag_is('man_made', 'works')} OR ({tag_is('amenity', 'parking')} AND {tag_is('hgv', 'yes')}) AS terminal_flag,
    'osm' AS source
  FROM map_pts)"""
