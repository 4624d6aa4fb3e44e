"""Feature stages and regression models. Every fitted stage has a ``transform(df)`` method."""
