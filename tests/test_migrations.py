"""What the migrations and the nightly run write beside their results."""

from tablesmith.plans import migrations, nightly
from tablesmith.sources.tables import SPECS


def unresolved(child, column, parent):
    return child.where(child[column].isNotNull()).join(parent.select(column), column, "left_anti").count()


def test_departments_keep_their_keys(spark, scratch_dir):
    """The register and its codes are made up for the test."""
    staff = [("E1", "a", " d02", None, None), ("E2", "b", "D99", "E1", "D01"), ("E3", "c", "D01", "E2", "D02"), ("E4", "d", "D01", "E1", None)]
    rows = [(e, n, d, m, None, None, c, "D77", "D01") for e, n, d, m, c in staff]
    staff = spark.createDataFrame(rows, SPECS["staff"].schema)

    def run(*depts):
        codes = spark.createDataFrame([("dept", d, d) for d in depts] + [("division", "V1", "one")], "code_type string, code_value string, code_name string")
        return migrations.migrate_staff_register(staff, codes, scratch_dir)

    first = {r.dept_code: r.dept_key for r in run("D02", "D05")["departments"].collect()}
    t = run("D01", "D02", "D05")
    keys = {r.dept_code: r.dept_key for r in t["departments"].collect()}
    assert {d: keys[d] for d in first} == first and len(set(keys.values())) == 3
    assert sorted((r.emp_code, r.priority) for r in t["transfer_choices"].collect()) == [("E3", 1), ("E3", 3)]
    assert sorted((r.emp_code, r.priority or 0, r.reason) for r in t["rejected"].collect()) == [
        ("E1", 2, "unknown_department"), ("E1", 3, "missing_first_choice"),
        ("E2", 0, "unknown_department"), ("E2", 1, "employee_rejected"), ("E2", 2, "employee_rejected"), ("E2", 3, "employee_rejected"),
        ("E3", 2, "unknown_department"), ("E4", 2, "unknown_department"), ("E4", 3, "missing_first_choice")]
    assert [tuple(r) for r in t["lost_managers"].collect()] == [("E3", "E2")]
