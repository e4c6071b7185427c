"""Credential scan: patterns by hand-worked cases, the network on examples it
has not seen. All keys and passwords here are made up."""

from stockweave.llm.credentials import base_findings, find_credentials, labelled_findings, train_network


def test_patterns():
    text = 'My_PASSWORD = "abcDEF12" token: short secret=token=abcdefgh AKIAABCDEFGHIJKL ' + "0f" * 16 + " AKIASHORT " + "a" * 31
    got = [(k, text[a:b]) for k, a, b in base_findings(text)]
    assert got == [("assign", 'PASSWORD = "abcDEF12'), ("assign", "secret=token=abcdefgh"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0f" * 16)]
    assert base_findings("toKen = abcdefghij") == [] and base_findings("api_key:'12345678'")[0][1:] == (0, 17)
    # The first match takes "token" as its value, which is too short, and the text up to there is spent.
    assert base_findings("secret: token: abcdefgh12") == []
    assert [f[0] for f in base_findings("token=" + "ab" * 16)] == ["assign", "hex"]


def test_network_finds_unseen_examples():
    net = train_network()
    rows, labels = labelled_findings(2000, seed=123)
    flagged = net.score(rows) >= net.threshold
    assert flagged[labels == 1].mean() > 0.94 and flagged[labels == 0].mean() < 0.02


def test_scan_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "é token=abcdefgh1 " + "word " * 200_000 + "Bearer x9Qz7LmP2vK8sT4wB6nR1yF3", "c"),
                                  (3, "plain-file-name-with-number-12", "d"), (None, "password:hunter2hunter2", "e")], "doc_id bigint, text string, findings string")
    got = sorted([(r.doc_id, [(f.kind, f.start, f.end) for f in r.findings]) for r in find_credentials(docs).collect()], key=repr)
    end = 18 + 5 * 200_000 + 7
    assert got == sorted([(1, []), (2, []), (3, [("assign", 2, 17), ("learned", end, end + 24)]), (3, []), (None, [("assign", 0, 23)])], key=repr)
    assert find_credentials(docs.limit(0)).count() == 0
