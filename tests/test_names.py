import pytest

from maskferry.functions.names import ColumnListError, resolve, split_list

COLUMNS = ["id", "city", "first_name", "last_name", "gender", "birthday", "score", "email_address"]


def test_trailing_comma_and_padding():
    assert resolve("first_name,last_name,", COLUMNS) == ["first_name", "last_name"]
    assert resolve(" First_Name,\tLAST_NAME ", COLUMNS) == ["first_name", "last_name"]


def test_list_order_and_repeats_kept_once():
    assert resolve("email_address,EMAIL_ADDRESS, first_name ,first_name", COLUMNS) == ["email_address", "first_name"]


def test_all_columns():
    assert resolve(",".join(COLUMNS), COLUMNS) == COLUMNS


@pytest.mark.parametrize("spec,reason", [("frist_name", "unknown_column"), ("", "empty_list"), (None, "empty_list"), (" , ,", "empty_list")])
def test_errors(spec, reason):
    with pytest.raises(ColumnListError) as err:
        resolve(spec, COLUMNS)
    assert err.value.reason == reason


def test_ambiguous_spelling_raises():
    with pytest.raises(ColumnListError) as err:
        resolve("name", ["name", "NAME"])
    assert err.value.reason == "ambiguous_column"


def test_split_list_sequence():
    assert split_list(["a", " b ", "", None]) == ["a", "b"]
