"""DuckDB reference queries that the tests use to validate the movie Spark jobs.

The two user-based queries self-join all users who share a title, so they are only suitable for small tables.
"""

_COMMON_TITLES = """
SELECT title, count(DISTINCT movie_id) AS movie_ids, count(user_id) AS rating_rows
FROM movies LEFT JOIN movie_ratings USING (movie_id) GROUP BY title HAVING rating_rows > 1000"""
_BOTH_RATINGS_VARY = "min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)"

TITLE_SEARCH = f"SELECT * FROM ({_COMMON_TITLES}) WHERE contains(title, 'Lantern')"

COMMON_TITLE_RATINGS = f"""
SELECT user_id, title, avg(rating) AS rating, count(*) AS ratings
FROM movie_ratings JOIN movies USING (movie_id) JOIN ({_COMMON_TITLES}) USING (title)
WHERE rating IS NOT NULL GROUP BY user_id, title"""

SIMILAR_MOVIES = f"""
WITH cells AS ({COMMON_TITLE_RATINGS}), pairs AS (
    SELECT a.title, b.title AS similar_title, count(*) AS shared_users,
        round(corr(a.rating, b.rating), 9) AS correlation
    FROM cells a JOIN cells b USING (user_id) GROUP BY a.title, b.title HAVING {_BOTH_RATINGS_VARY}
)
SELECT title, row_number() OVER (PARTITION BY title ORDER BY correlation DESC, similar_title)::INT AS place,
    similar_title, shared_users, correlation
FROM pairs QUALIFY place <= 10"""

_NEIGHBOURS = f"""
WITH cells AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS titles FROM ({COMMON_TITLE_RATINGS}))
SELECT a.user_id, b.user_id AS neighbour_id, count(*)::INT AS shared_titles, corr(a.rating, b.rating) AS r
FROM cells a JOIN cells b ON a.title = b.title AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id HAVING 10 * count(*) > 6 * max(a.titles) AND {_BOTH_RATINGS_VARY} AND round(r, 9) >= 0.65"""

SIMILAR_USERS = f"SELECT user_id, neighbour_id, shared_titles, round(r, 9) AS correlation FROM ({_NEIGHBOURS})"

USER_RECOMMENDATIONS = f"""
SELECT pairs.user_id, movie_id, title, count(*) AS ratings, avg(r * rating) AS score
FROM ({_NEIGHBOURS}) pairs JOIN movie_ratings seen ON seen.user_id = pairs.neighbour_id JOIN movies USING (movie_id)
WHERE rating IS NOT NULL GROUP BY pairs.user_id, movie_id, title HAVING round(score, 9) > 3.5"""
