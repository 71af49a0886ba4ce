"""The refined sales are joined with stored label spellings."""

from starmart.jobs import refined


def test_label_spellings_are_stored_before_sales_are_joined_with_them(spark, data_root, monkeypatch):
    refine, read = refined.refine_sales, []

    def noted(sales, returns, spellings):
        read.extend(spellings.inputFiles())
        return refine(sales, returns, spellings)

    monkeypatch.setattr(refined, "refine_sales", noted)
    assert refined.build_silver_sales(spark, f"{data_root}/sf0.001").count() > 0
    assert read and all("/label_spellings/" in f for f in read)
