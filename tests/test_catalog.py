"""The job registry and the reference SQL files agree."""

from churnwise.plans import catalog, jobs
from churnwise.sqlref import available, reference_sql


def test_every_sql_file_names_a_registered_job():
    assert set(available()) <= set(catalog.KEYS)


def test_every_registered_job_is_a_function_of_session_and_folder():
    for name, fn in catalog.QUERIES.items():
        assert fn is getattr(jobs, name)
        assert fn.__code__.co_argcount == 2, name


def test_sql_is_a_single_statement():
    for name in available():
        sql = reference_sql(name).strip()
        assert sql.startswith("--") and ";" not in sql, name
