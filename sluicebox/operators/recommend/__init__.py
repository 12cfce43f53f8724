"""Collaborative filtering on tables of `user_id`, `movie_id` and `rating`."""
