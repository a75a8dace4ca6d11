"""DataFrame-to-DataFrame operators of the audience, back-test, sizing, tiering and report stages."""
