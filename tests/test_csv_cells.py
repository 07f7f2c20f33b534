from wharf.sources.files import read_csv_files


def test_quoted_line_breaks_stay_in_their_cell(spark, tmp_path):
    (tmp_path / "a.csv").write_text('account_id,segment,balance,comment\n1,SMB,5,"two\nlines, ""quoted"""\n\n2,,"1,000",x"y\n3,,,z')
    rows = sorted((r.line_no, r.account_id, r.balance, r.comment) for r in read_csv_files(spark, str(tmp_path)).collect())
    assert [r[:3] for r in rows] == [(2, "1", "5"), (4, "2", "1,000"), (5, "3", None)]
    assert rows[0][3].split("\n")[0] == "two" and "lines, " in rows[0][3] and rows[2][3] == "z"
