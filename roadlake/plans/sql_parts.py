"""SQL fragments (DuckDB dialect) shared by the expected-result queries."""


def int_code(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}) AS INTEGER) END)")


def department(c: str) -> str:
    return (f"(CASE WHEN length(trim({c})) = 1 THEN '0' || trim({c}) "
            f"WHEN length(trim({c})) > 1 THEN trim({c}) END)")


TWO_WHEELER = "(2, 30, 31, 32, 33, 34)"


def format_accidents_cte() -> str:
    return f"""fa AS (
  SELECT v.Num_Acc, {department('c.dep')} AS department, {int_code('c.mois')} AS month,
         {int_code('c.lum')} AS lighting, {int_code('c.atm')} AS weather
  FROM vehicules v JOIN caracteristiques c ON v.Num_Acc = c.Num_Acc
  WHERE {int_code('v.catv')} IN {TWO_WHEELER})"""


def quotes_cte() -> str:
    return """q AS (
  SELECT s.snapshot, s.pdv_id, substring(s.cp, 1, 2) AS department, p.nom AS fuel,
         CAST(trim(p.valeur) AS DOUBLE) AS price
  FROM (SELECT snapshot, pdv_id, cp, unnest(prix) AS p FROM stations WHERE length(cp) >= 2) AS s(snapshot, pdv_id, cp, p)
  WHERE regexp_full_match(trim(p.valeur), '[0-9]+(\\.[0-9]+)?'))"""
