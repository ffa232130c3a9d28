-- Stretches of time in which two or more Approved bookings hold one room, from the overlaps of pairs.
WITH held AS (
  SELECT booking_id, room_id, start_time AS s, end_time AS e FROM bookings
  WHERE booking_status = 'Approved' AND room_id IS NOT NULL AND start_time < end_time),
clash AS (
  SELECT a.room_id, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
  FROM held a JOIN held b ON a.room_id = b.room_id AND a.booking_id < b.booking_id AND a.s < b.e AND b.s < a.e),
marked AS (
  SELECT *, s > max(e) OVER (PARTITION BY room_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fresh FROM clash),
numbered AS (
  SELECT *, count(*) FILTER (WHERE fresh IS NULL OR fresh) OVER (PARTITION BY room_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS span FROM marked),
spans AS (SELECT room_id, min(s) AS s, max(e) AS e FROM numbered GROUP BY room_id, span),
counts AS (
  SELECT p.room_id, p.s, p.e, count(*) AS n FROM spans p JOIN held h ON h.room_id = p.room_id AND h.s < p.e AND h.e > p.s GROUP BY 1, 2, 3),
peaks AS (
  SELECT p.room_id, p.s, max(k) AS peak FROM spans p JOIN (
    SELECT x.room_id, x.s AS t, count(*) AS k FROM (SELECT DISTINCT room_id, s FROM held) x
    JOIN held h ON h.room_id = x.room_id AND h.s <= x.s AND h.e > x.s GROUP BY 1, 2) m
    ON m.room_id = p.room_id AND m.t >= p.s AND m.t < p.e GROUP BY 1, 2)
SELECT c.room_id, timezone('UTC', c.s) AS span_start, timezone('UTC', c.e) AS span_end, c.n AS booking_count, p.peak AS peak_count
FROM counts c JOIN peaks p ON p.room_id = c.room_id AND p.s = c.s
