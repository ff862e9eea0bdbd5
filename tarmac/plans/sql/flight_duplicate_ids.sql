SELECT _id, count(*) AS n_rows,
       count(DISTINCT {'dofW': dofW, 'carrier': carrier, 'origin': origin, 'dest': dest, 'crsdephour': crsdephour,
                       'crsdeptime': crsdeptime, 'depdelay': depdelay, 'crsarrtime': crsarrtime, 'arrdelay': arrdelay,
                       'crselapsedtime': crselapsedtime, 'dist': dist}) AS n_versions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM flights WHERE _id IS NOT NULL
GROUP BY _id HAVING count(*) >= 2
