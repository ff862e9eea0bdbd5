SELECT _id, dofW, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist FROM flights WHERE period IN ('jan_feb', 'mar_apr')
