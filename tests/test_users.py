"""User-export operators on hand-made rows: blanks, repeats and case."""

from qalens.plans.testing import count_users, roster_of

USERS = "project_id long, name string, email string, is_active boolean, role string, seq long"


def test_users_per_project_and_roster(spark):
    # Made-up user records for the test, including a blank and a missing email.
    rows = [
        (1, "Ann", "ann@example.test", True, "tester", 1),
        (1, "Ann B", "ann@example.test", False, "lead", 5),
        (2, "Ann", "ann@example.test", True, "tester", 2),
        (2, "ANN", "ANN@example.test", True, "tester", 3),
        (2, "Blank", "  ", True, "tester", 4),
        (3, "None", None, False, "tester", 6),
    ]
    df = spark.createDataFrame(rows, USERS)
    per = {(r.project_id, r.all_projects): r.users for r in count_users(df).collect()}
    assert per == {(1, 0): 1, (2, 0): 2, (None, 1): 2}
    roster = {r.email: (r.name, r.role, r.status) for r in roster_of(df).collect()}
    assert roster == {"ann@example.test": ("Ann B", "lead", "inactive"), "ANN@example.test": ("ANN", "tester", "active")}
