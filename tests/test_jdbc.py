"""JDBC settings come from the environment only."""

import pytest

from tremorlake.sources import jdbc


def test_options_from_environment():
    # made-up connection settings for the test
    env = {jdbc.ENV_URL: "jdbc:mysql://db.example:3306/quakes", jdbc.ENV_USER: "reader", jdbc.ENV_PASSWORD: "not-a-real-secret"}
    assert jdbc.connection_options(env) == {"url": env[jdbc.ENV_URL], "user": "reader", "password": "not-a-real-secret"}


def test_missing_url_is_an_error():
    with pytest.raises(RuntimeError):
        jdbc.connection_options({})
